"""Names and roles of the crash columns."""

from __future__ import annotations

from dataclasses import dataclass

KEY = "crash_record_id"
TIME = "crash_date"
LABEL = "severe"
START_DATE = "2021-01-01"

# Category used for missing values in reports and option lists.
UNKNOWN = "UNKNOWN"

# Model inputs, in feature vector order.
NUMERIC_FEATURES = (
    "posted_speed_limit",
    "crash_hour",
    "crash_day_of_week",
    "crash_month",
    "num_units",
    "vehicle_count",
    "towed_vehicle_count",
    "people_count",
    "driver_count",
)
CATEGORICAL_FEATURES = (
    "traffic_control_device",
    "intersection_related_i",
    "hit_and_run_i",
    "work_zone_i",
    "weather_condition",
    "lighting_condition",
    "first_crash_type",
    "trafficway_type",
    "alignment",
    "roadway_surface_cond",
    "road_defect",
    "prim_contributory_cause",
    "sec_contributory_cause",
)

# Crash outcomes. These leak the label and must not be used as features.
INJURY_COLUMNS = (
    "injuries_fatal",
    "injuries_incapacitating",
    "injuries_non_incapacitating",
    "injuries_total",
)
SEVERE_RULE = "injuries_fatal > 0 OR injuries_incapacitating > 0"

# Crash report columns included in the curated table, in schema order.
SOURCE_COLUMNS = (
    KEY,
    TIME,
    "posted_speed_limit",
    *CATEGORICAL_FEATURES,
    "crash_hour",
    "crash_day_of_week",
    "crash_month",
    "num_units",
    *INJURY_COLUMNS,
)
VALUE_COLUMNS = tuple(c for c in SOURCE_COLUMNS if c != KEY)
NUMBER_COLUMNS = tuple(
    c for c in SOURCE_COLUMNS if c in NUMERIC_FEATURES + INJURY_COLUMNS
)

# Primary key column of each dataset.
RECORD_IDS = {"crashes": KEY, "vehicles": "crash_unit_id", "people": "person_id"}
DATASETS = tuple(RECORD_IDS)


@dataclass(frozen=True)
class ChildRollup:
    """Aggregation spec for a child dataset: total and flagged row counts per crash."""

    dataset: str
    total: str
    flagged: str
    flag_column: str
    flag_value: str

    @property
    def counts(self) -> tuple[str, str]:
        return self.total, self.flagged


VEHICLES = ChildRollup(
    "vehicles", "vehicle_count", "towed_vehicle_count", "towed_i", "Y"
)
PEOPLE = ChildRollup("people", "people_count", "driver_count", "person_type", "DRIVER")
COUNT_COLUMNS = VEHICLES.counts + PEOPLE.counts

CURATED_TABLE = "crash_features"
CURATED_COLUMNS = SOURCE_COLUMNS + COUNT_COLUMNS
TEXT_COLUMNS = (KEY, *CATEGORICAL_FEATURES)


def get_curated_type(column: str) -> str:
    """Return the SQL type of a column in the curated table."""
    if column == TIME:
        return "timestamp_ntz"
    return "string" if column in TEXT_COLUMNS else "double"


@dataclass(frozen=True)
class FeatureSpec:
    """A model's feature columns. Injury and label columns are rejected to prevent label leakage.

    Null categories are imputed with the mode, or treated as `UNKNOWN` if ``null_as_level`` is set.
    """

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    null_as_level: bool = False

    def __post_init__(self) -> None:
        leaky_cols = [
            name for name in self.columns if name.lower() in (*INJURY_COLUMNS, LABEL)
        ]
        if leaky_cols:
            raise ValueError(
                f"These columns reveal the label and cannot be features: {leaky_cols}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


FEATURES = FeatureSpec()
