"""DuckDB reference queries for the `scoring` plans."""

from roadrisk.plans.evaluation_sql import OUTCOME_COUNTS, OUTCOME_RATES
from roadrisk.plans.inputs_sql import (
    SCORED_CRASHES,
    SCORED_REQUESTS,
    STORED_THRESHOLD,
    RANGES_AND_OPTIONS,
    risk_band,
    each,
    top_slots,
)
from roadrisk.schema import FEATURES

_DISPLAY_NAMES = r"""
names AS (
    SELECT slot_name, array_to_string(list_transform(
        regexp_extract_all(
            replace(replace(replace(slot_name, 'num__', ''), 'cat__', ''), '_', ' '), '\pL+|\PL+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS display_name
    FROM model_slots
)"""

SCORE_JOB = f"""
WITH {SCORED_REQUESTS}, {_DISPLAY_NAMES},
lists AS (
    SELECT request_id, list(display_name ORDER BY rank_no) AS shown,
        list(direction ORDER BY rank_no) AS directions
    FROM factors JOIN names USING (slot_name) GROUP BY 1
)
SELECT request_id, probability, risk_band, {STORED_THRESHOLD} AS threshold, predicted,
    coalesce(shown, []) AS top_features, coalesce(directions, []) AS top_directions
FROM scored LEFT JOIN lists USING (request_id)
"""

BATCH_SCORE = f"WITH {SCORED_CRASHES} SELECT * FROM scored"

TREE_SCORE = f"""
WITH RECURSIVE {SCORED_REQUESTS},
walk(request_id, tree_no, node_no) AS (
    SELECT request_id, unnest((SELECT list(tree_no) FROM model_trees WHERE node_no = 0)), 0
    FROM requests
    UNION ALL
    SELECT request_id, tree_no, 2 * node_no + CASE WHEN slot_value < amount THEN 1 ELSE 2 END
    FROM walk JOIN model_trees USING (tree_no, node_no)
    JOIN slot_values USING (request_id, slot_name) WHERE NOT is_leaf
)
SELECT request_id, sum(amount) AS margin, 1 / (1 + exp(-margin)) AS probability,
    {risk_band("probability")} AS risk_band, (probability >= {STORED_THRESHOLD})::INT AS predicted
FROM walk JOIN model_trees USING (tree_no, node_no) WHERE is_leaf GROUP BY request_id
"""

LINEAR_CONTRIBUTIONS = f"""
WITH {SCORED_REQUESTS}
SELECT request_id, slot_name, slot_value, slot_value * coefficient AS contribution
FROM slot_values WHERE feature IN ({each("'@'", FEATURES.numeric)}) OR slot_value = 1
"""

TOP_CONTRIBUTORS = f"""
WITH {SCORED_REQUESTS}, {_DISPLAY_NAMES}
SELECT request_id, rank_no, slot_name, display_name, round_even(contribution, 5) AS impact_score,
    direction
FROM factors JOIN names USING (slot_name)
"""

IMPORTANCE_CONTRIBUTIONS = f"""
WITH {SCORED_REQUESTS}
SELECT request_id, rank_no, slot_name, round_even(contribution, 5) AS impact_score, direction
FROM ({top_slots("request_id", "importance")})
"""

CONFORM_INPUTS = f"""
WITH {RANGES_AND_OPTIONS}, {SCORED_REQUESTS},
choices AS (
    SELECT feature,
        coalesce(list(category ORDER BY rank_no) FILTER (rank_no > 0), ['UNKNOWN']) AS listed
    FROM feature_list LEFT JOIN options USING (feature) WHERE NOT is_numeric GROUP BY 1
),
conformed AS (
    SELECT *, coalesce(given, listed[1]) AS category,
        CASE WHEN number IS NULL THEN default_value WHEN number < range_min THEN range_min
            WHEN number > range_max THEN range_max ELSE number END AS within
    FROM cells LEFT JOIN ranges USING (feature) LEFT JOIN choices USING (feature)
)
SELECT request_id,
    {each("max(within) FILTER (feature = '@') AS @", FEATURES.numeric)},
    {each("max(category) FILTER (feature = '@') AS @", FEATURES.categorical)},
    (count(*) FILTER (number IS NULL AND given IS NULL))::INT AS defaulted_count,
    (count(*) FILTER (number <> within))::INT AS clamped_count,
    (count(*) FILTER (NOT list_contains(listed, given)))::INT AS off_list_count
FROM conformed GROUP BY request_id
"""

MONTHLY_MODEL_BACKTEST = f"""
WITH {SCORED_CRASHES}
SELECT * EXCLUDE (f1) FROM (
    SELECT month_end, {OUTCOME_COUNTS}, avg(probability) AS mean_probability, {OUTCOME_RATES}
    FROM (
        SELECT last_day(crash_date) AS month_end, severe AS label, probability,
            {STORED_THRESHOLD} AS threshold
        FROM scored JOIN labelled USING (crash_record_id)
    )
    GROUP BY month_end
)
"""

CONTRIBUTOR_SUMMARY = f"""
WITH {SCORED_CRASHES}
SELECT risk_band, slot_name, count(*) AS crash_count, count(*) FILTER (rank_no = 1) AS first_count,
    count(*) FILTER (contribution > 0) AS up_count, avg(abs(contribution)) AS mean_abs_contribution
FROM scored JOIN factors USING (crash_record_id) GROUP BY ALL
"""

SPEED_LIMIT_WHAT_IF = f"""
WITH {SCORED_CRASHES},
limits AS (
    SELECT unnest(range(10, 41, 5))::INT AS speed_limit, slot_no, center, spread, coefficient
    FROM model_slots WHERE feature = 'posted_speed_limit'
),
others AS (
    SELECT crash_record_id, max(slot_no) FILTER (feature = 'posted_speed_limit') AS slot_no,
        sum(slot_value * coefficient) FILTER (feature <> 'posted_speed_limit') AS rest
    FROM slot_values GROUP BY 1
),
rescored AS (
    SELECT speed_limit, risk_band AS own_band,
        1 / (1 + exp(1.5 - rest - (speed_limit - center) / spread * coefficient)) AS p,
        CASE WHEN p IS NOT NULL THEN {risk_band("p")} END AS new_band
    FROM limits LEFT JOIN (others JOIN scored USING (crash_record_id)) USING (slot_no)
)
SELECT speed_limit, avg(p) AS mean_probability, count(*) FILTER (new_band = 'Low') AS low_count,
    count(*) FILTER (new_band = 'Medium') AS medium_count,
    count(*) FILTER (new_band = 'High') AS high_count,
    count(*) FILTER (new_band <> own_band) AS changed_count
FROM rescored GROUP BY speed_limit
"""

RISKIEST_CRASHES = f"""
WITH {SCORED_CRASHES},
candidates AS (
    SELECT last_day(crash_date) AS month_end, crash_record_id,
        round_even(probability, 6) AS probability, slot_name AS top_slot, severe
    FROM scored JOIN labelled USING (crash_record_id)
    LEFT JOIN (FROM factors WHERE rank_no = 1) USING (crash_record_id)
)
SELECT month_end,
    (row_number() OVER (PARTITION BY month_end ORDER BY probability DESC, crash_record_id))::INT
        AS rank_no,
    * EXCLUDE (month_end)
FROM candidates QUALIFY rank_no <= 10
"""
