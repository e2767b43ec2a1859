"""DuckDB SQL reference queries for the `evaluation` plans."""

from roadrisk.plans.inputs_sql import STORED_THRESHOLD, risk_band, safe_divide

OUTCOME_COUNTS = """
    count(*) FILTER (label = 0 AND probability < threshold) AS tn,
    count(*) FILTER (label = 0 AND probability >= threshold) AS fp,
    count(*) FILTER (label = 1 AND probability < threshold) AS fn,
    count(*) FILTER (label = 1 AND probability >= threshold) AS tp"""

OUTCOME_RATES = f"""
    {safe_divide("tp", "tp + fp")} AS precision_severe,
    {safe_divide("tp", "tp + fn")} AS recall_severe,
    {safe_divide("2 * tp", "2 * tp + fn + fp")} AS f1,
    {safe_divide("5 * tp", "5 * tp + 4 * fn + fp")} AS f2"""

MEASURED = f"""
scores AS (SELECT * FROM candidate_scores WHERE probability IS NOT NULL),
sweep AS (
    SELECT candidate_id, threshold_no, threshold, {OUTCOME_COUNTS}, {OUTCOME_RATES}
    FROM (
        SELECT *,
            0.1::DOUBLE + threshold_no * ((0.1::DOUBLE + 0.05::DOUBLE) - 0.1::DOUBLE) AS threshold
        FROM (SELECT *, unnest(range(16))::INT AS threshold_no FROM scores)
    )
    GROUP BY candidate_id, threshold_no, threshold
),
tuned AS (
    SELECT * FROM sweep
    QUALIFY row_number() OVER (
        PARTITION BY candidate_id ORDER BY f2 DESC, recall_severe DESC, threshold_no) = 1
),
ranked AS (
    SELECT *, (sum(label) OVER down)::BIGINT AS tp, (sum(1 - label) OVER down)::BIGINT AS fp,
        sum(1 - label) OVER (PARTITION BY candidate_id, probability) AS tied,
        (sum(label) OVER whole)::BIGINT AS positives,
        (sum(1 - label) OVER whole)::BIGINT AS negatives
    FROM scores
    WINDOW whole AS (PARTITION BY candidate_id),
        down AS (PARTITION BY candidate_id ORDER BY probability DESC)
),
areas AS (
    SELECT candidate_id, positives, negatives,
        avg((negatives - fp + tied / 2) / nullif(negatives, 0)) FILTER (label = 1) AS roc_auc,
        coalesce(avg(tp / (tp + fp)) FILTER (label = 1), 0) AS pr_auc
    FROM ranked GROUP BY candidate_id, positives, negatives
),
leaderboard AS (
    FROM model_candidates JOIN tuned USING (candidate_id) JOIN areas USING (candidate_id)
)"""

CONFUSION_METRICS = f"""
SELECT candidate_id, {OUTCOME_COUNTS}, {OUTCOME_RATES}
FROM (SELECT *, {STORED_THRESHOLD} AS threshold FROM candidate_scores WHERE probability IS NOT NULL)
GROUP BY candidate_id
"""

ROC_AUC = (
    f"WITH {MEASURED} SELECT candidate_id, positives, negatives, roc_auc FROM areas"
)

AVERAGE_PRECISION = f"WITH {MEASURED} SELECT candidate_id, positives, pr_auc FROM areas"

SCORE_CURVES = f"""
WITH {MEASURED}
SELECT DISTINCT candidate_id, probability AS cutoff, tp, fp, tp / (tp + fp) AS precision_severe,
    {safe_divide("tp", "positives")} AS recall_severe, {safe_divide("fp", "negatives")} AS false_positive_rate
FROM ranked
"""

THRESHOLD_SWEEP = f"""
WITH {MEASURED}
SELECT candidate_id, threshold_no, threshold, tp, fp, fn, recall_severe, f2 FROM sweep
"""

BEST_THRESHOLD = f"""
WITH {MEASURED} SELECT candidate_id, threshold_no, threshold, f2, recall_severe FROM tuned
"""

EVALUATE_CANDIDATES = f"""
WITH {MEASURED}
SELECT candidate_id, model_name, threshold, roc_auc, pr_auc, f1, f2, precision_severe,
    recall_severe, tn, fp, fn, tp
FROM leaderboard
"""

SELECT_BEST_MODEL = f"""
WITH {MEASURED}
SELECT candidate_id, model_name, hyperparameters, threshold, recall_severe, pr_auc, f2
FROM leaderboard ORDER BY recall_severe DESC, round(pr_auc, 9) DESC, f2 DESC, candidate_id LIMIT 1
"""

RISK_BAND_CALIBRATION = f"""
SELECT candidate_id, {risk_band("probability")} AS risk_band, count(*) AS case_count,
    sum(label)::BIGINT AS severe_count, avg(probability) AS mean_probability,
    avg(label) AS severe_rate,
    sum(label) / nullif(sum(sum(label)) OVER (PARTITION BY candidate_id), 0) AS severe_share
FROM candidate_scores WHERE probability IS NOT NULL GROUP BY candidate_id, risk_band
"""
