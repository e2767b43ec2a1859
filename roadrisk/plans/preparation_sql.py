"""DuckDB reference queries for the `preparation` plans."""

from roadrisk.plans.inputs_sql import (
    CATEGORICAL,
    NUMERIC,
    SPLITS,
    RANGES_AND_OPTIONS,
    each,
)
from roadrisk.schema import FEATURES

_PREPROCESSING_CTES = f"""{SPLITS},
medians AS (
    SELECT feature, coalesce(median(number) FILTER (split = 'train'), 0) AS fill
    FROM numbers GROUP BY 1
),
imputed AS (SELECT *, coalesce(number, fill) AS x FROM numbers JOIN medians USING (feature)),
scaling AS (
    SELECT feature, avg(x) AS center,
        CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS spread
    FROM imputed WHERE split = 'train' GROUP BY 1
),
scaled AS (
    SELECT *, coalesce((x - center) / spread, x) AS z FROM imputed LEFT JOIN scaling USING (feature)
),
modes AS (
    SELECT feature, category AS usual FROM categories WHERE split = 'train' AND category IS NOT NULL
    GROUP BY feature, category
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1
),
completed AS (
    SELECT crash_record_id, split, feature, coalesce(category, usual) AS category,
        categories.category IS NULL AND usual IS NOT NULL AS was_filled
    FROM categories LEFT JOIN modes USING (feature)
),
slots AS (
    SELECT (row_number() OVER (ORDER BY feature_no, category) - 1)::INT AS slot_no,
        coalesce('cat__' || feature || '_' || category, 'num__' || feature) AS slot_name,
        feature, category, train_count
    FROM feature_list JOIN (
        SELECT feature, category, count(*) AS train_count
        FROM completed WHERE split = 'train' AND category IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT feature, NULL, (SELECT count(*) FROM splits WHERE split = 'train')
        FROM feature_list WHERE is_numeric
    ) USING (feature)
)"""

TRAINING_FRAME = f"""
WITH {SPLITS}
SELECT crash_record_id, row_no, crash_date, severe, {NUMERIC}, {CATEGORICAL} FROM splits
"""

TIME_SPLIT = (
    f"WITH {SPLITS} SELECT crash_record_id, crash_date, row_no, split FROM splits"
)

SPLIT_SUMMARY = f"""
WITH {SPLITS}
SELECT split, count(*) AS crash_count, sum(severe)::BIGINT AS severe_count,
    avg(severe) AS severe_rate, min(crash_date) AS first_date, max(crash_date) AS last_date
FROM splits GROUP BY split
"""

CLASS_WEIGHTS = f"""
WITH {SPLITS},
classes AS (
    SELECT 'train' AS fit_set, severe, count(*) AS crash_count
    FROM splits WHERE split = 'train' GROUP BY severe
    UNION ALL SELECT 'refit', severe, count(*) FROM splits WHERE split <> 'test' GROUP BY severe
)
SELECT *, sum(crash_count) OVER whole / (2 * crash_count) AS balanced_weight,
    CASE WHEN severe = 0 THEN 1 ELSE (sum(crash_count) OVER whole - crash_count) / crash_count END
        AS boosting_weight
FROM classes WINDOW whole AS (PARTITION BY fit_set)
"""

IMPUTE_AND_SCALE = f"""
WITH {_PREPROCESSING_CTES}
SELECT feature, split, fill, center, spread, count(*) FILTER (number IS NULL) AS filled_count,
    min(z) AS scaled_min, max(z) AS scaled_max
FROM scaled WHERE center IS NOT NULL GROUP BY ALL
"""

IMPUTE_MODE = f"""
WITH {_PREPROCESSING_CTES}
SELECT crash_record_id, split,
    {each("max(category) FILTER (feature = '@') AS @", FEATURES.categorical)},
    (count(*) FILTER (was_filled))::INT AS filled_count
FROM completed GROUP BY crash_record_id, split
"""

ONE_HOT_SLOTS = f"WITH {_PREPROCESSING_CTES} SELECT * FROM slots"

ASSEMBLE_FEATURES = f"""
WITH {_PREPROCESSING_CTES},
numeric_block AS (
    SELECT crash_record_id, split, {each("max(z) FILTER (feature = '@') AS @", FEATURES.numeric)}
    FROM scaled GROUP BY crash_record_id, split
),
category_block AS (
    SELECT crash_record_id, list(slot_no ORDER BY slot_no) AS active
    FROM completed JOIN slots USING (feature, category) GROUP BY 1
)
SELECT numeric_block.*, coalesce(active, []) AS active_slots,
    (SELECT count(*) FROM slots)::INT AS slot_count
FROM numeric_block LEFT JOIN category_block USING (crash_record_id)
"""

UNSEEN_LEVELS = f"""
WITH {SPLITS}
SELECT split, feature, category, count(*) AS crash_count, min(crash_date) AS first_date
FROM categories ANTI JOIN (FROM categories WHERE split = 'train') USING (feature, category)
WHERE category IS NOT NULL GROUP BY ALL
"""

SPLIT_DRIFT = f"""
WITH {SPLITS},
cells AS (
    SELECT split, feature, (number + 0)::VARCHAR AS cell FROM numbers
    UNION ALL SELECT split, feature, category FROM categories
),
shares AS (
    SELECT split, feature, cell, count(*) / sum(count(*)) OVER (PARTITION BY split, feature) AS part
    FROM cells GROUP BY split, feature, cell
),
paired AS (
    SELECT split, feature, cell, sum(earlier) AS earlier, sum(later) AS later
    FROM (
        SELECT unnest(['validation', 'test']) AS split, feature, cell, part AS earlier, 0 AS later
        FROM shares WHERE shares.split = 'train'
        UNION ALL SELECT split, feature, cell, 0, part FROM shares WHERE split <> 'train'
    )
    GROUP BY ALL
)
SELECT feature, split, sum(abs(earlier - later)) / 2 AS distance,
    coalesce(sum(earlier) FILTER (cell IS NULL), 0) AS train_null_share,
    coalesce(sum(later) FILTER (cell IS NULL), 0) AS split_null_share
FROM paired GROUP BY ALL HAVING sum(earlier) > 0 AND sum(later) > 0
"""

CATEGORY_OPTIONS = f"WITH {RANGES_AND_OPTIONS} SELECT * FROM options"

NUMERIC_RANGES = f"WITH {RANGES_AND_OPTIONS} SELECT * FROM ranges"

MODEL_CARD = f"""
WITH {RANGES_AND_OPTIONS},
lists AS (SELECT feature, list(category ORDER BY rank_no) AS listed FROM options GROUP BY 1)
SELECT feature, feature_no, CASE WHEN is_numeric THEN 'numeric' ELSE 'categorical' END AS kind,
    range_min, range_max, default_value,
    CASE WHEN NOT is_numeric THEN coalesce(listed, []) END AS choices,
    0.2::DOUBLE AS low_max, 0.5::DOUBLE AS medium_max
FROM feature_list LEFT JOIN ranges USING (feature) LEFT JOIN lists USING (feature)
"""
