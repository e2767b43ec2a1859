"""DuckDB SQL reference queries for the `curation` plans."""

from roadrisk.plans.inputs_sql import (
    CURATED,
    HAS_BAD_NUMBER,
    as_number,
    as_timestamp,
    null_if_missing,
    curation_ctes,
    each,
    safe_divide,
)
from roadrisk.schema import COUNT_COLUMNS, DATASETS, NUMBER_COLUMNS, SOURCE_COLUMNS

FEATURE_TABLE = f"WITH {CURATED} SELECT * FROM curated"

REJECTED_CRASHES = f"""
WITH {CURATED},
checked AS (
    SELECT CASE
        WHEN {null_if_missing("crash_date")} IS NULL THEN NULL
        WHEN {as_timestamp("crash_date")} IS NULL THEN 'malformed_date'
        WHEN {as_timestamp("crash_date")} < TIMESTAMP '2021-01-01' THEN NULL
        WHEN {null_if_missing("crash_record_id")} IS NULL THEN 'missing_id'
        WHEN {HAS_BAD_NUMBER} THEN 'malformed_number'
        WHEN crash_record_id NOT IN (SELECT crash_record_id FROM curated)
            THEN 'conflicting_versions'
        END AS reject_reason, {each("@", SOURCE_COLUMNS)}
    FROM crashes_raw
)
SELECT * FROM checked WHERE reject_reason IS NOT NULL
"""

VEHICLE_ROLLUP = f"""
SELECT crash_record_id, count(*)::DOUBLE AS vehicle_count,
    (count(*) FILTER (towed_i = 'Y'))::DOUBLE AS towed_vehicle_count
FROM vehicles_raw WHERE {null_if_missing("crash_record_id")} IS NOT NULL GROUP BY 1
"""

PEOPLE_ROLLUP = f"""
SELECT crash_record_id, count(*)::DOUBLE AS people_count,
    (count(*) FILTER (person_type = 'DRIVER'))::DOUBLE AS driver_count
FROM people_raw WHERE {null_if_missing("crash_record_id")} IS NOT NULL GROUP BY 1
"""

LENIENT_CAST = f"""
SELECT *, coalesce(injuries_fatal > 0 OR injuries_incapacitating > 0, false)::INT AS severe
FROM (
    SELECT {null_if_missing("crash_record_id")} AS crash_record_id, {as_timestamp("crash_date")} AS crash_date,
        {each(as_number("@") + " AS @", NUMBER_COLUMNS)}
    FROM crashes_raw
)
WHERE crash_date IS NOT NULL
"""

CAST_VIOLATIONS = f"""
SELECT column_name, raw_text, count(*) AS row_count
FROM crashes_raw UNPIVOT (raw_text FOR column_name IN (crash_date, {each("@", NUMBER_COLUMNS)}))
WHERE {null_if_missing("raw_text")} IS NOT NULL AND CASE WHEN column_name = 'crash_date'
    THEN {as_timestamp("raw_text")} IS NULL ELSE {as_number("raw_text")} IS NULL END
GROUP BY ALL
"""

KEY_VIOLATIONS = f"""
WITH {CURATED}, versions AS (SELECT *, count(*) AS copies FROM in_scope GROUP BY ALL)
SELECT coalesce(versions.crash_record_id, '') AS crash_record_id,
    CASE WHEN versions.crash_record_id IS NULL THEN 'missing' WHEN count(*) = 1 THEN 'copies'
        ELSE 'conflict' END AS kind,
    sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM versions GROUP BY versions.crash_record_id
HAVING versions.crash_record_id IS NULL OR sum(copies) > 1
"""

TABLE_COUNTS = f"""
WITH {CURATED}
SELECT 'crash_features' AS table_name, count(*) AS row_count FROM curated
{each("UNION ALL SELECT '@_raw', count(*) FROM @_raw", DATASETS, " ")}
"""

TABLE_GUARDS = f"""
WITH {CURATED},
checks(check_name, observed, required) AS (
    {each("SELECT '@_rows', count(*), 1::BIGINT FROM @_raw", DATASETS, " UNION ALL ")}
    UNION ALL SELECT 'feature_rows', count(*), 1000 FROM curated
    UNION ALL SELECT 'source_columns', count(*), 24 FROM (DESCRIBE crashes_raw)
        WHERE column_name IN ({each("'@'", SOURCE_COLUMNS)})
)
SELECT *, observed >= required AS passed FROM checks
"""

COVERAGE_REPORT = f"""
WITH {CURATED},
counts AS (
    SELECT count(*) AS feature_rows, (SELECT count(*) FROM in_scope) AS crash_rows,
        count(*) FILTER (vehicle_count > 0) AS with_vehicles,
        count(*) FILTER (people_count > 0) AS with_people
    FROM curated
)
SELECT feature_rows, crash_rows,
    round_even({safe_divide("feature_rows", "crash_rows")}, 4) AS join_coverage,
    join_coverage >= 0.9 AS coverage_target_met,
    {safe_divide("with_vehicles", "feature_rows")} AS vehicle_match_rate,
    {safe_divide("with_people", "feature_rows")} AS people_match_rate,
    (SELECT count(*) FROM vehicles_raw ANTI JOIN curated USING (crash_record_id))
        AS unmatched_vehicles,
    (SELECT count(*) FROM people_raw ANTI JOIN curated USING (crash_record_id)) AS unmatched_people
FROM counts
"""


def _live_table_stats(start_date: str) -> str:
    return f"""
    WITH {curation_ctes(start_date)}
    SELECT count(*) AS live_rows, min(crash_date) AS first_date,
        coalesce(sum(vehicle_count), 0)::BIGINT AS vehicle_total,
        coalesce(sum(people_count), 0)::BIGINT AS people_total
    FROM curated"""


CURATED_TABLE_REPLACE = f"""
WITH first_build AS ({_live_table_stats("2021-01-01")}),
strict_check AS (
    WITH {curation_ctes("2024-01-01")}
    SELECT count(*) = count(DISTINCT crash_record_id) AND count(*) FILTER ({HAS_BAD_NUMBER}) = 0
        AND (SELECT count(crash_date) = count({as_timestamp("crash_date")}) FROM cleaned)
    FROM in_scope
)
SELECT 1 AS attempt, true AS published, * FROM first_build
UNION ALL SELECT 2, false, * FROM first_build WHERE NOT (FROM strict_check)
UNION ALL SELECT 2, true, * FROM ({_live_table_stats("2024-01-01")}) WHERE (FROM strict_check)
UNION ALL SELECT 3, true, * FROM ({_live_table_stats("2023-01-01")})
"""

_FIRST_BATCH_FILTER = f"{as_timestamp('published_on')} < TIMESTAMP '2025-01-01'"

INCREMENTAL_FEATURE_REFRESH = f"""
WITH earlier AS (WITH {curation_ctes(rows=_FIRST_BATCH_FILTER)} FROM curated), later AS ({FEATURE_TABLE})
SELECT coalesce(earlier.crash_record_id, later.crash_record_id) AS crash_record_id,
    CASE WHEN earlier.crash_record_id IS NULL THEN 'inserted'
        WHEN later.crash_record_id IS NULL THEN 'deleted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS change_type,
    {each("later.@", COUNT_COLUMNS)}
FROM earlier FULL JOIN later ON earlier.crash_record_id = later.crash_record_id
"""
