"""Feature vector layout: one slot per numeric feature and one per known category."""

from __future__ import annotations

import json
import re
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from roadrisk.functions.sql import (
    constant_array,
    literal,
    lookup_keys,
    quote_identifier,
)
from roadrisk.operators.cleaning import require_columns
from roadrisk.schema import FeatureSpec

# The layout is sent to every task with the model, so check its size wherever one is built.
MAX_LAYOUT_BYTES = 64 << 20

NUMERIC_PREFIX = "num__"
CATEGORY_PREFIX = "cat__"

_LETTER_RUN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Slot:
    """A feature vector element, computed as ``(x - center) / spread``.

    x is the numeric value or, for a one-hot slot, whether the feature equals ``category``.
    If the feature is missing, x is ``fill``.
    """

    slot_name: str
    feature: str
    category: str | None
    fill: float
    center: float = 0.0
    spread: float = 1.0

    @property
    def display_name(self) -> str:
        """Human-readable name: ``cat__road_defect_RUT/HOLE`` becomes ``Road Defect Rut/Hole``."""
        base_name = self.slot_name.replace(NUMERIC_PREFIX, "").replace(
            CATEGORY_PREFIX, ""
        )
        return _LETTER_RUN.sub(
            lambda match: match[0].capitalize(), base_name.replace("_", " ")
        )


@dataclass(frozen=True)
class SlotLayout:
    """Fitted preprocessing parameters, in slot order.

    Includes categorical imputation: a missing category sets the slot whose ``fill`` is 1, if any.
    """

    slots: tuple[Slot, ...]

    def __len__(self) -> int:
        return len(self.slots)

    @cached_property
    def numeric(self) -> dict[str, int]:
        """The slot index of each numeric feature."""
        return {
            s.feature: index for index, s in enumerate(self.slots) if s.category is None
        }

    @cached_property
    def levels(self) -> dict[str, dict[str, int]]:
        """The slot index of each category, for each categorical feature that has slots."""
        levels: dict[str, dict[str, int]] = {}
        for index, slot in enumerate(self.slots):
            if slot.category is not None:
                levels.setdefault(slot.feature, {})[slot.category] = index
        return levels

    @cached_property
    def features(self) -> FeatureSpec:
        return FeatureSpec(tuple(self.numeric), tuple(self.levels))

    def scaled(self, feature: str, value_expr: str | None = None) -> str:
        """Return SQL that imputes and scales a numeric feature, or ``value_expr`` in its place."""
        slot = self.slots[self.numeric[feature]]
        imputed = f"coalesce(nanvl({value_expr or quote_identifier(feature)}, NULL), {literal(slot.fill)})"
        return f"(({imputed} - {literal(slot.center)}) / {literal(slot.spread)})"

    def default(self, feature: str) -> str | None:
        """Return the category used to impute nulls, if any."""
        slots = (self.slots[index] for index in self.levels[feature].values())
        return next((slot.category for slot in slots if slot.fill), None)

    def filled(self, feature: str) -> str:
        """Return SQL that fills nulls in a categorical feature with its default category."""
        return (
            f"coalesce({quote_identifier(feature)}, {literal(self.default(feature))})"
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``slot_places`` and ``slot_values``: the slot index and value for each of `features`.

        The index is null for a category that has no slot.
        """
        require_columns(df, self.features.columns, "the rows to encode")
        numeric_indices = constant_array(self.numeric.values(), "int")
        category_indices = lookup_keys(
            self.levels.values(), map(self.filled, self.levels)
        )
        values = [self.scaled(name) for name in self.numeric] + ["1D"] * len(
            self.levels
        )
        return df.selectExpr(
            "*",
            f"concat({numeric_indices}, {category_indices}) AS slot_places",
            f"array({', '.join(values)}) AS slot_values",
        )

    def to_json(self) -> str:
        return json.dumps([astuple(slot) for slot in self.slots])

    @classmethod
    def from_json(cls, json_str: str) -> SlotLayout:
        return cls(tuple(Slot(*fields) for fields in json.loads(json_str)))
