"""DuckDB SQL reference queries for the `exploration` plans."""

from roadrisk.plans.exploration import CONDITIONS
from roadrisk.plans.inputs_sql import CURATED, SPLITS, each
from roadrisk.schema import CURATED_COLUMNS, FEATURES, INJURY_COLUMNS

_FILLED = f"""{CURATED},
filled AS (SELECT * REPLACE ({each("coalesce(@, 0) AS @", INJURY_COLUMNS)}) FROM labelled)"""

FEATURE_SUMMARY = f"""
WITH {CURATED}
SELECT count(*) AS rows_total, avg(severe) AS severe_rate,
    avg(posted_speed_limit) AS avg_speed_limit, avg(vehicle_count) AS avg_vehicle_count
FROM labelled
"""

DESCRIBE_NUMERIC = f"WITH {_FILLED} " + each(
    """SELECT '@' AS column_name, count(@) AS value_count, avg(@) AS mean, stddev_samp(@) AS std,
        min(@) AS min_value, quantile_cont(@, 0.25) AS p25, quantile_cont(@, 0.5) AS p50,
        quantile_cont(@, 0.75) AS p75, max(@) AS max_value
    FROM filled""",
    (*FEATURES.numeric, "injuries_total"),
    " UNION ALL ",
)

_NULL_COUNTS = each(
    "SELECT '@' AS column_name, count(*) FILTER (@ IS NULL) AS null_count, count(*) n FROM filled",
    (*CURATED_COLUMNS, "severe"),
    " UNION ALL ",
)

MISSING_PROFILE = f"""
WITH {_FILLED}
SELECT column_name, (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS rank_no,
    null_count, 100 * null_count / nullif(n, 0) AS missing_pct
FROM ({_NULL_COUNTS}) QUALIFY rank_no <= 20
"""

SPEED_HISTOGRAM = f"""
WITH {CURATED},
speeds AS (SELECT posted_speed_limit AS speed FROM curated WHERE speed IS NOT NULL),
span AS (
    SELECT (min(speed) = max(speed))::INT / 2 AS pad, min(speed) - pad AS lo, max(speed) + pad AS hi
    FROM speeds HAVING count(*) > 0
),
bins AS (
    SELECT bin_no::INT AS bin_no, lo + bin_no * ((hi - lo) / 30) AS lower_edge,
        CASE WHEN bin_no = 29 THEN hi ELSE lo + (bin_no + 1) * ((hi - lo) / 30) END AS upper_edge
    FROM (SELECT *, unnest(range(30)) AS bin_no FROM span)
)
SELECT bins.*, count(speed) AS crash_count
FROM bins LEFT JOIN speeds ON speed >= lower_edge AND (speed < upper_edge OR bin_no = 29)
GROUP BY ALL
"""

HOUR_AND_LABEL_COUNTS = f"""
WITH {CURATED}
SELECT 'crash_hour' AS column_name, crash_hour AS column_value, count(*) AS crash_count
FROM labelled WHERE crash_hour IS NOT NULL GROUP BY crash_hour
UNION ALL SELECT 'severe', severe, count(*) FROM labelled GROUP BY severe
"""

WEATHER_SEVERE_RATE = f"""
WITH {CURATED},
rates AS (
    SELECT coalesce(weather_condition, 'UNKNOWN') AS weather, count(*) AS crash_count,
        count(weather_condition) AS rated_count,
        avg(severe) FILTER (weather_condition IS NOT NULL) AS severe_rate
    FROM labelled GROUP BY 1
)
SELECT weather AS weather_condition,
    (row_number() OVER (ORDER BY crash_count DESC, weather))::INT AS rank_no, * EXCLUDE (weather)
FROM rates QUALIFY rank_no <= 10
"""

KEEP_TOP_CATEGORIES = f"""
WITH {CURATED}
SELECT crash_record_id, crash_date, severe, coalesce(weather_condition, 'UNKNOWN') weather_condition
FROM labelled
WHERE coalesce(weather_condition, 'UNKNOWN') IN (
    SELECT weather_condition FROM ({WEATHER_SEVERE_RATE}))
"""

MONTHLY_SEVERE_RATE = f"""
WITH {CURATED},
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(crash_date)), max(crash_date), INTERVAL 1 MONTH))) AS month_end
    FROM labelled
)
SELECT month_end, count(severe) AS crash_count, coalesce(sum(severe), 0)::BIGINT AS severe_count,
    avg(severe) AS severe_rate
FROM months LEFT JOIN labelled ON month_end = last_day(crash_date) GROUP BY 1
"""

_CONTINGENCY_CTES = f"""{SPLITS},
frequent AS (
    SELECT feature, category, count(*) AS n, sum(1 - severe)::BIGINT AS non_severe_count,
        sum(severe)::BIGINT AS severe_count
    FROM categories WHERE category IS NOT NULL GROUP BY feature, category
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) <= 8
),
crossed AS (
    SELECT *, n * sum(non_severe_count) OVER kept / sum(n) OVER kept AS expected_non_severe,
        n * sum(severe_count) OVER kept / sum(n) OVER kept AS expected_severe,
        (count(*) OVER kept - 1) * (expected_severe * expected_non_severe > 0)::INT AS dof
    FROM frequent WINDOW kept AS (PARTITION BY feature)
)"""

CONTINGENCY_TABLE = f"""
WITH {_CONTINGENCY_CTES}
SELECT category AS lighting_condition, non_severe_count, severe_count, expected_non_severe,
    expected_severe
FROM crossed WHERE feature = 'lighting_condition'
"""

_DEVIATIONS = each(
    "pow(greatest(abs(@_count - expected_@) - (dof = 1)::INT / 2, 0), 2) / expected_@",
    ("non_severe", "severe"),
    " + ",
)

# The p-value is the regularised upper gamma function: a series for small x, else a continued fraction.
CHI_SQUARE_SCREEN = f"""
WITH {_CONTINGENCY_CTES},
statistics AS (
    SELECT feature, sum(n)::BIGINT AS crash_count, dof::INT AS dof,
        CASE WHEN dof = 0 THEN 0 ELSE sum({_DEVIATIONS}) END AS chi2, dof / 2 AS a, chi2 / 2 AS x
    FROM crossed GROUP BY feature, dof
),
tails AS (
    SELECT *, CASE WHEN x = 0 THEN 1
        WHEN x < a + 1 THEN 1 - list_sum(list_transform(range(200),
            lambda k: exp((a + k) * ln(x) - x - lgamma(a + k + 1))))
        ELSE exp(a * ln(x) - x - lgamma(a)) / (x + list_reduce(range(500, 0, -1)::DOUBLE[],
            lambda rest, k: (k - a) / (1 + k / (x + rest)), 0::DOUBLE))
        END AS tail
    FROM statistics
)
SELECT feature, crash_count, dof, chi2, CASE WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value,
    tail < 0.05 AS significant
FROM tails
"""

HIGH_RISK_CONDITIONS = f"""
WITH {CURATED},
combinations AS (
    SELECT {each("coalesce(@, 'UNKNOWN') AS @", CONDITIONS)}, posted_speed_limit,
        count(*) AS crash_count, sum(severe)::BIGINT AS severe_count
    FROM labelled WHERE posted_speed_limit IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
)
SELECT *, severe_count / crash_count AS severe_rate,
    severe_rate / (SELECT nullif(avg(severe), 0) FROM labelled) AS lift,
    rank() OVER (ORDER BY severe_count / crash_count DESC) AS rank_no
FROM combinations
"""

_LIGHTING_TEST = each("(SELECT @ FROM lighting) AS @", ("chi2", "dof", "p_value"))

EXPLORE_JOB = f"""
WITH {SPLITS}, lighting AS (FROM ({CHI_SQUARE_SCREEN}) WHERE feature = 'lighting_condition')
SELECT count(*) AS row_count, 29 AS column_count, round_even(avg(severe), 4) AS severe_rate,
    (SELECT column_name FROM ({MISSING_PROFILE}) WHERE rank_no = 1 AND missing_pct IS NOT NULL)
        AS most_missing_column,
    (SELECT crash_hour FROM curated WHERE crash_hour IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS busiest_hour,
    (SELECT coalesce(weather_condition, 'UNKNOWN') FROM curated
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_weather,
    coalesce(datediff('month', min(crash_date), max(crash_date)) + 1, 0)::INT AS month_count,
    {_LIGHTING_TEST},
    {each("count(*) FILTER (split = '@') AS @_rows", ("train", "validation", "test"))}
FROM splits
"""

MISSING_CATEGORY_RATES = f"WITH {CURATED} " + each(
    """SELECT '@' AS feature, count(*) - count(@) AS null_count,
        count(*) FILTER (@ = 'UNKNOWN') AS unknown_count,
        count(nullif(@, 'UNKNOWN')) AS known_count, avg(severe) FILTER (@ IS NULL) AS null_rate,
        avg(severe) FILTER (@ = 'UNKNOWN') AS unknown_rate,
        avg(severe) FILTER (@ <> 'UNKNOWN') AS known_rate,
        avg(severe) FILTER (nullif(@, 'UNKNOWN') IS NULL) AS merged_rate
    FROM labelled""",
    FEATURES.categorical,
    " UNION ALL ",
)
