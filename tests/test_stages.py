"""End-to-end CLI tests for pipeline stages, which share state only through the workspace."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadrisk.cli import main
from roadrisk.plans import curation_sql, inputs
from roadrisk.schema import DATASETS
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, report, collect_sorted_rows

PAGE_SIZE = 500


@pytest.fixture
def recorded(small_dir, tmp_path) -> str:
    """Write the raw tables as a table of paginated API responses and return its path."""
    responses = []
    for dataset in DATASETS:
        records = pq.read_table(f"{small_dir}/{dataset}_raw.parquet").to_pylist()
        for offset in range(0, len(records) + 1, PAGE_SIZE):
            response = {
                "page_id": len(responses),
                "run_id": 1,
                "dataset": dataset,
                "page_offset": offset,
                "fetched_at": datetime(2026, 1, 1),
                "http_status": 200,
                "body": json.dumps(records[offset : offset + PAGE_SIZE]),
            }
            responses.append(response)
    return (
        write_tables({"api_pages": responses}, tmp_path, small_dir)
        + "/api_pages.parquet"
    )


def test_pipeline_resumes_after_prepare_and_scores_requests(
    workspace, small_dir, recorded
):
    common_args = [
        "--workspace",
        workspace.root,
        "--run-id",
        "1",
        "--page-size",
        str(PAGE_SIZE),
    ]
    assert (
        main([*common_args, "--responses", recorded, "--mode", "ingest", "prepare"])
        == 0
    )
    assert_matches_sql(workspace.curated.read(), curation_sql.FEATURE_TABLE, small_dir)

    requests_path = f"{small_dir}/scoring_requests.parquet"
    resume_args = [
        "--grid",
        "logistic",
        "--requests",
        requests_path,
        "--conform",
        "--mode",
        "all",
    ]
    assert main([*common_args, *resume_args]) == 0
    assert workspace.curated.version() == 1

    (metrics_path,) = Path(workspace.model.current_folder(), "metrics").glob("*.json")
    metrics = json.loads(metrics_path.read_text())
    assert (
        sum(map(sum, metrics["test_metrics"]["confusion_matrix"]))
        == metrics["test_rows"]
    )
    predictions = workspace.scores.read().collect()
    request_ids = set(pq.read_table(requests_path)["request_id"].to_pylist())
    assert sorted(prediction.request_id for prediction in predictions) == sorted(
        request_ids
    )
    for prediction in predictions:
        assert prediction.threshold == metrics["validation_selection"]["threshold"]
        assert prediction.predicted == (prediction.probability >= prediction.threshold)
        assert len(prediction.top_features) == len(prediction.top_directions) == 5


@pytest.mark.parametrize(
    "options",
    [["--responses", "recorded"], ["--page-size", "0"], ["--start-date", "2021-13-01"]],
)
def test_invalid_cli_options_are_rejected(workspace, capsys, options):
    with pytest.raises(SystemExit):
        main(["--workspace", workspace.root, "--mode", "ingest", *options])
    assert options[0] in capsys.readouterr().err.splitlines()[-1]


def test_prepare_reports_row_capped_snapshots(workspace, recorded, caplog):
    options = ["--workspace", workspace.root, "--responses", recorded]
    options += ["--page-size", str(PAGE_SIZE), "--max-rows-per-dataset", "30"]
    assert main([*options, "--mode", "ingest", "prepare"]) == 0
    sources_df = workspace.report("sources").read()
    assert dict(collect_sorted_rows(sources_df, "dataset", "row_cap")) == dict.fromkeys(
        DATASETS, 30
    )
    assert "stop at a row cap" in caplog.text
