"""DuckDB batch reference queries for the final results of the `streams` plans."""

from roadrisk.plans.curation_sql import LENIENT_CAST, PEOPLE_ROLLUP, VEHICLE_ROLLUP
from roadrisk.plans.evaluation_sql import MEASURED
from roadrisk.plans.inputs_sql import PULLS, SCORED_REQUESTS, each
from roadrisk.schema import COUNT_COLUMNS

STREAM_PAGE_INGEST = f"""
WITH {PULLS}
SELECT run_id, dataset, page_offset, count(*) AS response_count,
    count(*) FILTER (NOT good) AS bad_count, min(page_id) FILTER (good) AS page_id,
    (arg_min(json_array_length(doc), page_id) FILTER (good))::INT AS record_count
FROM responses GROUP BY run_id, dataset, page_offset
"""

STREAM_CHILD_ROLLUP = f"""
SELECT crash_record_id, {each("coalesce(@, 0) AS @", COUNT_COLUMNS)}
FROM ({VEHICLE_ROLLUP}) FULL JOIN ({PEOPLE_ROLLUP}) USING (crash_record_id)
"""

STREAM_MONTHLY_RATE = f"""
SELECT month_end, count(*) AS crash_count, sum(severe)::BIGINT AS severe_count,
    avg(severe) AS severe_rate
FROM (
    SELECT last_day(crash_date) AS month_end, crash_record_id, max(severe) AS severe
    FROM ({LENIENT_CAST})
    WHERE crash_record_id IS NOT NULL AND crash_date >= TIMESTAMP '2021-01-01' GROUP BY ALL
)
GROUP BY month_end
"""

STREAM_SCORE_REQUESTS = f"""
WITH {SCORED_REQUESTS}
SELECT request_id, requested_at, probability, risk_band, predicted
FROM scored JOIN requests USING (request_id)
"""

STREAM_DAILY_BANDS = f"""
SELECT requested_at::DATE AS request_day, risk_band, count(*) AS request_count,
    avg(probability) AS mean_probability, max(probability) AS max_probability
FROM ({STREAM_SCORE_REQUESTS}) GROUP BY ALL
"""

STREAM_THRESHOLD_MONITOR = f"""
WITH {MEASURED}
SELECT candidate_id, threshold_no, threshold, tn, fp, fn, tp, f2, recall_severe FROM tuned
"""
