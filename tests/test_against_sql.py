"""Check each SQL-expressible analysis against DuckDB on regular and edge-case data."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from roadrisk.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    snapshots,
    snapshots_sql,
)
from tests.support import assert_matches_sql, get_physical_plan

REFERENCE_SQL = {
    ingestion.ingest_job: ingestion_sql.INGEST_JOB,
    ingestion.ingest_resume: ingestion_sql.INGEST_RESUME,
    ingestion.quick_test_ingest: ingestion_sql.QUICK_TEST_INGEST,
    ingestion.snapshot_round_trip: ingestion_sql.SNAPSHOT_ROUND_TRIP,
    ingestion.paged_json_scan: ingestion_sql.PAGED_JSON_SCAN,
    ingestion.records_to_table: ingestion_sql.RECORDS_TO_TABLE,
    ingestion.page_key_drift: ingestion_sql.PAGE_KEY_DRIFT,
    ingestion.page_overlap_audit: ingestion_sql.PAGE_OVERLAP_AUDIT,
    snapshots.latest_snapshot_scan: snapshots_sql.LATEST_SNAPSHOT_SCAN,
    snapshots.raw_table_load: snapshots_sql.RAW_TABLE_LOAD,
    snapshots.prepare_job: snapshots_sql.PREPARE_JOB,
    snapshots.snapshot_diff: snapshots_sql.SNAPSHOT_DIFF,
    snapshots.snapshot_upsert: snapshots_sql.SNAPSHOT_UPSERT,
    exploration.explore_job: exploration_sql.EXPLORE_JOB,
    exploration.feature_summary: exploration_sql.FEATURE_SUMMARY,
    exploration.describe_numeric: exploration_sql.DESCRIBE_NUMERIC,
    exploration.missing_profile: exploration_sql.MISSING_PROFILE,
    exploration.speed_histogram: exploration_sql.SPEED_HISTOGRAM,
    exploration.hour_and_label_counts: exploration_sql.HOUR_AND_LABEL_COUNTS,
    exploration.keep_top_categories: exploration_sql.KEEP_TOP_CATEGORIES,
    exploration.weather_severe_rate: exploration_sql.WEATHER_SEVERE_RATE,
    exploration.missing_category_rates: exploration_sql.MISSING_CATEGORY_RATES,
    exploration.monthly_severe_rate: exploration_sql.MONTHLY_SEVERE_RATE,
    exploration.contingency_table: exploration_sql.CONTINGENCY_TABLE,
    exploration.chi_square_screen: exploration_sql.CHI_SQUARE_SCREEN,
    exploration.high_risk_conditions: exploration_sql.HIGH_RISK_CONDITIONS,
    preparation.training_frame: preparation_sql.TRAINING_FRAME,
    preparation.time_split: preparation_sql.TIME_SPLIT,
    preparation.split_summary: preparation_sql.SPLIT_SUMMARY,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.impute_and_scale: preparation_sql.IMPUTE_AND_SCALE,
    preparation.impute_mode: preparation_sql.IMPUTE_MODE,
    preparation.one_hot_slots: preparation_sql.ONE_HOT_SLOTS,
    preparation.assemble_features: preparation_sql.ASSEMBLE_FEATURES,
    preparation.unseen_levels: preparation_sql.UNSEEN_LEVELS,
    preparation.split_drift: preparation_sql.SPLIT_DRIFT,
    preparation.category_options: preparation_sql.CATEGORY_OPTIONS,
    preparation.numeric_ranges: preparation_sql.NUMERIC_RANGES,
    preparation.model_card: preparation_sql.MODEL_CARD,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.score_curves: evaluation_sql.SCORE_CURVES,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.evaluate_candidates: evaluation_sql.EVALUATE_CANDIDATES,
    evaluation.select_best_model: evaluation_sql.SELECT_BEST_MODEL,
    evaluation.risk_band_calibration: evaluation_sql.RISK_BAND_CALIBRATION,
    scoring.score_job: scoring_sql.SCORE_JOB,
    scoring.batch_score: scoring_sql.BATCH_SCORE,
    scoring.tree_score: scoring_sql.TREE_SCORE,
    scoring.linear_contributions: scoring_sql.LINEAR_CONTRIBUTIONS,
    scoring.top_contributors: scoring_sql.TOP_CONTRIBUTORS,
    scoring.importance_contributions: scoring_sql.IMPORTANCE_CONTRIBUTIONS,
    scoring.conform_inputs: scoring_sql.CONFORM_INPUTS,
    scoring.monthly_model_backtest: scoring_sql.MONTHLY_MODEL_BACKTEST,
    scoring.contributor_summary: scoring_sql.CONTRIBUTOR_SUMMARY,
    scoring.speed_limit_what_if: scoring_sql.SPEED_LIMIT_WHAT_IF,
    scoring.riskiest_crashes: scoring_sql.RISKIEST_CRASHES,
}

# These queries return rows or default values even when the input tables are empty.
EMPTY_INPUT_QUERIES = (
    exploration.describe_numeric,
    exploration.explore_job,
    exploration.feature_summary,
    ingestion.ingest_job,
    exploration.missing_category_rates,
    exploration.missing_profile,
    preparation.model_card,
    preparation.one_hot_slots,
    evaluation.select_best_model,
    snapshots.snapshot_diff,
    exploration.speed_histogram,
    scoring.speed_limit_what_if,
)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every write during the test, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("analysis", REFERENCE_SQL)
def test_result_matches_sql(spark, request, written_plans, analysis, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = analysis(spark, data_dir)
    plans = "".join([*written_plans, get_physical_plan(result_df)])
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plans
    ]
    assert_matches_sql(result_df, REFERENCE_SQL[analysis], data_dir)


@pytest.mark.parametrize("analysis", EMPTY_INPUT_QUERIES)
def test_result_matches_sql_on_empty_tables(spark, empty_dir, analysis):
    assert_matches_sql(analysis(spark, empty_dir), REFERENCE_SQL[analysis], empty_dir)
