"""DuckDB reference queries for the `snapshots` plans."""

from roadrisk.plans.inputs_sql import CURATED, null_if_missing, each, safe_divide
from roadrisk.schema import SOURCE_COLUMNS

# Parses each record of a complete snapshot into a map of normalised column names to values.
_RECORDS = r"""
lines AS (
    SELECT snapshot_name, list_transform(
        regexp_extract_all(csv_text, '((?:"[^"]*"|[^"\r\n])+)', 1),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        )) AS lines
    FROM snapshot_files JOIN snapshot_index USING (snapshot_name) WHERE is_complete
),
records AS (
    SELECT snapshot_name, map(header, cells) AS record
    FROM (
        SELECT snapshot_name, list_transform(lines[1], lambda name: lower(trim(name))) AS header,
            unnest(lines[2:]) AS cells
        FROM lines
    )
),
latest AS (
    SELECT dataset, snapshot_name FROM snapshot_index WHERE is_complete
    QUALIFY row_number() OVER (
        PARTITION BY dataset ORDER BY is_sample, modified_at DESC, snapshot_name DESC) = 1
),
latest_records AS (FROM latest JOIN records USING (snapshot_name))"""

_CLEANED_CELL = null_if_missing("record['@']") + " AS @"

_CRASH_HISTORY = f"""{_RECORDS},
history AS (
    SELECT snapshot_name, row_number() OVER (ORDER BY modified_at DESC, snapshot_name DESC) AS age
    FROM snapshot_index WHERE dataset = 'crashes' AND is_complete AND NOT is_sample
),
versions AS (
    SELECT * FROM (
        SELECT DISTINCT snapshot_name, age, {each(_CLEANED_CELL, SOURCE_COLUMNS)}
        FROM history JOIN records USING (snapshot_name)
    )
    WHERE crash_record_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY snapshot_name, crash_record_id) = 1
)"""

LATEST_SNAPSHOT_SCAN = f"""
WITH {_RECORDS}
SELECT dataset, snapshot_name,
    {each("record['@'] AS @", ["crash_record_id", "crash_date", "report_note"])}
FROM latest_records
"""

RAW_TABLE_LOAD = f"""
WITH {_RECORDS},
names AS (
    SELECT DISTINCT dataset, lower(trim(unnest(lines[1]))) AS column_name
    FROM latest JOIN lines USING (snapshot_name)
),
cells AS (
    SELECT dataset, unnest(map_keys(record)) AS column_name, unnest(map_values(record)) AS cell
    FROM latest_records
)
SELECT dataset || '_raw' AS table_name, column_name, count(cell) AS row_count,
    count(cell) - count({null_if_missing("cell")}) AS null_count,
    count(DISTINCT {null_if_missing("cell")}) AS distinct_count,
    coalesce(sum(length({null_if_missing("cell")})), 0)::BIGINT AS char_count
FROM names LEFT JOIN cells USING (dataset, column_name) GROUP BY dataset, column_name
"""

PREPARE_JOB = f"""
WITH {_RECORDS},
crashes_raw AS (
    SELECT {each(_CLEANED_CELL, SOURCE_COLUMNS)} FROM latest_records WHERE dataset = 'crashes'
),
vehicles_raw AS (
    SELECT {each(_CLEANED_CELL, ["crash_record_id", "towed_i"])}
    FROM latest_records WHERE dataset = 'vehicles'
),
people_raw AS (
    SELECT {each(_CLEANED_CELL, ["crash_record_id", "person_type"])}
    FROM latest_records WHERE dataset = 'people'
),
{CURATED},
figures AS (
    SELECT (SELECT count(*) FROM crashes_raw) AS crashes_loaded,
        (SELECT count(*) FROM vehicles_raw) AS vehicles_loaded,
        (SELECT count(*) FROM people_raw) AS people_loaded,
        count(*) AS rows_total, avg(severe) AS severe_rate,
        avg(posted_speed_limit) AS avg_speed_limit, avg(vehicle_count) AS avg_vehicle_count,
        (SELECT count(*) FROM in_scope) AS crash_rows
    FROM labelled
)
SELECT *, round_even({safe_divide("rows_total", "crash_rows")}, 4) AS join_coverage,
    join_coverage >= 0.9 AS coverage_target_met
FROM figures
"""

_CHANGED = each(
    "CASE WHEN a.@ IS DISTINCT FROM b.@ THEN '@' END", sorted(SOURCE_COLUMNS)
)

SNAPSHOT_DIFF = f"""
WITH {_CRASH_HISTORY}
SELECT coalesce(a.crash_record_id, b.crash_record_id) AS crash_record_id,
    CASE WHEN a.age IS NULL THEN 'added' WHEN b.age IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN list_filter([{_CHANGED}], lambda name: name IS NOT NULL)
        ELSE [] END AS changed_columns
FROM (FROM versions WHERE age = 2) a
FULL JOIN (FROM versions WHERE age = 1) b ON a.crash_record_id = b.crash_record_id
WHERE change_type <> 'changed' OR len(changed_columns) > 0
"""

SNAPSHOT_UPSERT = f"""
WITH {_CRASH_HISTORY}
SELECT {each("@", SOURCE_COLUMNS)},
    arg_max(snapshot_name, age) OVER crash AS first_snapshot,
    snapshot_name AS last_snapshot,
    (count(*) OVER crash)::INT AS snapshot_count
FROM versions WINDOW crash AS (PARTITION BY crash_record_id) QUALIFY age = min(age) OVER crash
"""
