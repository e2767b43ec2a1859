"""DuckDB reference queries for the `ingestion` plans."""

from roadrisk.plans.inputs_sql import PULLS, as_timestamp, null_if_missing, each
from roadrisk.schema import DATASETS

_FIRST_PAGE_COLUMNS = """
first_page AS (SELECT DISTINCT run_id, dataset, field_name FROM fields WHERE page_offset = 0)"""

INGEST_JOB = f"""
WITH {PULLS}, {_FIRST_PAGE_COLUMNS},
sizes AS (SELECT run_id, dataset, count(*) AS n FROM records GROUP BY ALL),
headers AS (
    SELECT run_id, dataset, string_agg(field_name, ',' ORDER BY field_name) AS names
    FROM first_page GROUP BY ALL
)
SELECT run_id, dataset, status, coalesce(n, 0) AS row_count,
    CASE WHEN status = 'saved' THEN coalesce(names, '') END AS header
FROM pulls LEFT JOIN sizes USING (run_id, dataset) LEFT JOIN headers USING (run_id, dataset)
"""

INGEST_RESUME = f"""
WITH {PULLS}, {_FIRST_PAGE_COLUMNS}
SELECT run_id, dataset,
    coalesce(CASE WHEN field_name IS NOT NULL THEN record ->> 'crash_record_id' END, '')
        AS crash_record_id,
    count(*) AS record_count
FROM records
LEFT JOIN (FROM first_page WHERE field_name = 'crash_record_id') USING (run_id, dataset)
GROUP BY ALL
"""

QUICK_TEST_INGEST = each(
    f"""(
    SELECT '@' AS dataset, id AS crash_record_id, moment AS crash_date
    FROM (SELECT {null_if_missing("crash_record_id")} AS id, {as_timestamp("crash_date")} AS moment FROM @_raw)
    WHERE moment >= TIMESTAMP '2021-01-01' ORDER BY moment, id NULLS LAST LIMIT 5000)""",
    DATASETS,
    " UNION ALL ",
)

SNAPSHOT_ROUND_TRIP = "SELECT coalesce(COLUMNS(*), '') FROM crashes_raw"

PAGED_JSON_SCAN = f"""
WITH {PULLS}
SELECT run_id, dataset, record_no, page_id, record ->> 'crash_record_id' AS crash_record_id,
    record ->> 'crash_date' AS crash_date, len(json_keys(record))::INT AS key_count
FROM records
"""

RECORDS_TO_TABLE = f"""
WITH {PULLS}, {_FIRST_PAGE_COLUMNS}
SELECT run_id, dataset, page_id, record_no, field_name AS column_name,
    coalesce(field_value, '') AS cell
FROM records JOIN first_page USING (run_id, dataset)
LEFT JOIN fields USING (run_id, dataset, page_id, record_no, field_name)
"""

PAGE_KEY_DRIFT = f"""
WITH {PULLS}
SELECT run_id, dataset, field_name, min(page_offset) AS first_offset, count(*) AS record_count,
    count(field_value) AS value_count, min(page_offset) = 0 AS kept
FROM fields GROUP BY ALL
"""

PAGE_OVERLAP_AUDIT = f"""
WITH {PULLS}
SELECT run_id, dataset, field_value AS record_id, count(*) AS record_count,
    count(DISTINCT page_id) AS page_count, min(page_offset) AS first_offset,
    max(page_offset) AS last_offset
FROM fields
WHERE {null_if_missing("field_value")} IS NOT NULL AND (dataset, field_name) IN (
    ('crashes', 'crash_record_id'), ('vehicles', 'crash_unit_id'), ('people', 'person_id'))
GROUP BY ALL HAVING page_count > 1
"""
