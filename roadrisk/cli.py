"""Command-line interface: ``python -m roadrisk --workspace FOLDER --mode STAGE``."""

from __future__ import annotations

import argparse
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadrisk.errors import RoadRiskError
from roadrisk.jobs.stages import MODES, Run
from roadrisk.jobs.workspace import Workspace
from roadrisk.ml.classifiers import FULL_GRID, LOGISTIC_GRID
from roadrisk.runtime import build_session
from roadrisk.schema import DATASETS, START_DATE, FeatureSpec
from roadrisk.sources.database import URL_SETTING, Database
from roadrisk.sources.pages import DEFAULT_PAGE_SIZE, PullRequest
from roadrisk.sources.remote import PagedService, fetch_datasets
from roadrisk.sources.tables import read_parquet

log = logging.getLogger(__name__)

TOKEN_ENV_VAR = "ROADRISK_APP_TOKEN"
_PARAM_GRIDS = {"full": FULL_GRID, "logistic": LOGISTIC_GRID}


def parse_iso_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def count(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadrisk", description="Road-crash risk stages on Spark"
    )
    add_arg = parser.add_argument
    add_arg(
        "--workspace",
        required=True,
        help="shared folder for snapshots, tables and models",
    )
    add_arg(
        "--mode",
        required=True,
        nargs="+",
        choices=(*MODES, "all"),
        help="the stages to run",
    )
    add_arg("--run-id", type=int, help="resume this run, skipping its finished stages")
    add_arg(
        "--start-date",
        type=parse_iso_date,
        help=f"first day in scope; by default {START_DATE}",
    )

    add_arg = parser.add_argument_group("ingest").add_argument
    add_arg(
        "--source-url",
        help=f"the paged service; its token is read from {TOKEN_ENV_VAR}",
    )
    for dataset in DATASETS:
        add_arg(
            f"--{dataset}-resource",
            default=dataset,
            help=f"the service's name for {dataset}",
        )
    add_arg(
        "--responses",
        help="Parquet table of recorded responses, in place of the service",
    )
    add_arg(
        "--page-size",
        type=count,
        help=f"records per request; by default {DEFAULT_PAGE_SIZE}",
    )
    add_arg(
        "--max-rows-per-dataset",
        type=count,
        help="keep only the earliest rows, for a trial",
    )
    add_arg(
        "--keep-late-keys",
        action="store_true",
        help="also keep keys absent from page one",
    )

    add_arg = parser.add_argument_group("prepare, train and score").add_argument
    add_arg(
        "--strict",
        action="store_true",
        help="fail on a bad row, rather than set it aside",
    )
    add_arg(
        "--date-format",
        action="append",
        default=[],
        help="also accept, say, MM/dd/yyyy",
    )
    add_arg(
        "--training-csv",
        help="train from this plain curated CSV, in place of the table",
    )
    add_arg(
        "--null-as-level",
        action="store_true",
        help="model a missing category as UNKNOWN",
    )
    add_arg(
        "--grid", choices=_PARAM_GRIDS, default="full", help="the candidates to search"
    )
    add_arg(
        "--requests",
        help="Parquet table of requests to score; by default the test crashes",
    )
    add_arg(
        "--conform",
        action="store_true",
        help="pull inputs into the model's usual ranges",
    )
    return parser


def _build_fetcher(
    spark: SparkSession, args: argparse.Namespace, run_id: int
) -> Callable[[PullRequest], DataFrame] | None:
    if args.responses:
        return lambda request: read_parquet(spark, args.responses)
    if args.source_url:
        resources = {
            dataset: getattr(args, f"{dataset}_resource") for dataset in DATASETS
        }
        service = PagedService(
            args.source_url, resources, os.environ.get(TOKEN_ENV_VAR)
        )
        return lambda request: fetch_datasets(spark, service, request, run_id)
    return None


def _run(spark: SparkSession, args: argparse.Namespace) -> Run:
    run_id = time.time_ns() // 1_000_000 if args.run_id is None else args.run_id
    start_date = args.start_date or START_DATE
    request = PullRequest(
        # Recorded responses have their own start date, so filter them only if --start-date is set.
        start_date=args.start_date if args.responses else start_date,
        page_size=args.page_size or DEFAULT_PAGE_SIZE,
        max_rows=args.max_rows_per_dataset,
        keep_late_keys=args.keep_late_keys,
    )
    return Run(
        Workspace(spark, args.workspace.rstrip("/")),
        run_id,
        fetch=_build_fetcher(spark, args, run_id),
        pull=request,
        start_date=start_date,
        strict=args.strict,
        database=(
            Database.from_session(spark) if spark.conf.get(URL_SETTING, None) else None
        ),
        candidates=_PARAM_GRIDS[args.grid],
        requests=read_parquet(spark, args.requests) if args.requests else None,
        conform=args.conform,
        date_formats=args.date_format,
        features=FeatureSpec(null_as_level=args.null_as_level),
        training_csv=args.training_csv,
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.responses and not args.page_size:
        # If the page size is too large, the first page of every fetch is mistaken for the last.
        parser.error("--responses needs the --page-size that they were requested with")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadrisk").setLevel(logging.INFO)
    try:
        run = _run(build_session(), args)
        log.info("To resume this run after a stop, pass --run-id %s", run.run_id)
        results = run.execute(*(MODES if "all" in args.mode else args.mode))
    except RoadRiskError as exc:
        log.error("%s", exc)
        return 1
    for mode, result in results.items():
        print(f"{mode}:")
        result.show(truncate=60)
    return 0
