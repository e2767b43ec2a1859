"""Fetch datasets from a paginated JSON API using parallel requests."""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import partial
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from roadrisk import errors
from roadrisk.errors import SourceError
from roadrisk.runtime import run_in_parallel, materialize, union_all
from roadrisk.schema import TIME
from roadrisk.sources.pages import PAGE_FILE_OPTIONS, ROW_CAP, PullRequest

# Request timeout and the header that carries the API access token.
TIMEOUT_SECONDS = 90
TOKEN_HEADER = "X-App-Token"

# Many records share a date, so break ties on the API's row ID to keep pagination deterministic.
STABLE_ORDER = f"{TIME} ASC, :id ASC"

# (url, query parameters, headers, timeout in seconds) -> (status, body)
Transport = Callable[
    [str, Mapping[str, str], Mapping[str, str], float], tuple[int, str]
]

# Default minimum task size, to amortize each task's cost of writing a file and reporting back.
_TASK_PAGES, _TASK_RECORDS = 64, 100_000

_FETCHED_ARROW_SCHEMA = pa.schema(
    {
        "page_offset": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "body": pa.string(),
        "problem": pa.string(),
    }
)
_FETCHED_SCHEMA = (
    "page_offset bigint, fetched_at timestamp_ntz, body string, problem string"
)


def http_get(
    url: str, parameters: Mapping[str, str], headers: Mapping[str, str], timeout: float
) -> tuple[int, str]:
    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(parameters)}")
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return exc.code, ""


@dataclass(frozen=True)
class _PaginationPlan:
    """Pagination for a dataset: ``expected`` records per the API, up to exclusive offset ``stop``."""

    dataset: str
    scope: Mapping[str, str]
    size: int
    expected: int
    stop: int

    @property
    def offsets(self) -> range:
        return range(0, min(self.expected, self.stop - 1) + 1, self.size)


@dataclass(frozen=True)
class PagedService:
    """Client for a paginated API that serves each dataset at ``<base_url>/<resource>.json``.

    ``connections`` limits concurrent requests per dataset. Retrying a lost task repeats at most
    ``pages_per_task`` requests: by default 64, or enough small pages for 100,000 records. Requests
    that hit a timeout, rate limit, server error or malformed body are tried up to ``attempts``
    times. The pull fails once attempts are exhausted, or immediately on any other HTTP error.
    """

    base_url: str
    resources: Mapping[str, str]
    token: str | None = field(default=None, repr=False)
    connections: int = 8
    pages_per_task: int | None = None
    attempts: int = 4
    pause_seconds: float = 1.0
    transport: Transport = http_get

    def count(self, dataset: str, filters: Mapping[str, str]) -> int:
        _, (count_record,) = self._get(
            dataset, {**filters, "$select": "count(*) AS total"}
        )
        return int(count_record["total"])

    def fetch(
        self, plan: _PaginationPlan, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per page. Errors become the last row so Spark does not retry the task."""
        offsets = (
            offset for batch in batches for offset in batch.column(0).to_pylist()
        )
        try:
            for offset, body in self._pages(plan, offsets):
                now = datetime.now(timezone.utc).replace(tzinfo=None)
                yield pa.record_batch(
                    [[offset], [now], [body], [None]], schema=_FETCHED_ARROW_SCHEMA
                )
        except SourceError as exc:
            yield pa.record_batch(
                [[None], [None], [None], [str(exc)]], schema=_FETCHED_ARROW_SCHEMA
            )

    def _pages(
        self, plan: _PaginationPlan, offsets: Iterator[int]
    ) -> Iterator[tuple[int, str]]:
        """Fetch each page and yield its offset and response body.

        The task with the last offset keeps paginating if the dataset grew after it was counted.
        If the pull reaches the row cap, a final empty page marks the end of the data.
        """
        query = {**plan.scope, "$order": STABLE_ORDER, "$limit": str(plan.size)}
        for offset in offsets:
            while offset < plan.stop:
                body, records = self._get(
                    plan.dataset, {**query, "$offset": str(offset)}
                )
                if (
                    not min(plan.size, plan.expected - offset)
                    <= len(records)
                    <= plan.size
                ):
                    raise SourceError(
                        f"Could not fetch {plan.dataset} at {offset}: {len(records)} records on "
                        f"a page of {plan.size}, with {plan.expected} due in all"
                    )
                yield offset, body
                if offset < plan.offsets[-1] or len(records) < plan.size:
                    break
                offset += plan.size
            else:
                yield offset, "[]"

    def _get(
        self, dataset: str, parameters: Mapping[str, str]
    ) -> tuple[str, list[dict]]:
        url = f"{self.base_url.rstrip('/')}/{self.resources[dataset]}.json"
        headers = {TOKEN_HEADER: self.token} if self.token else {}
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * (2**attempt - 1))
            try:
                status, body = self.transport(url, parameters, headers, TIMEOUT_SECONDS)
                if status == 200:
                    return body, _parse_records(body)
            except (OSError, HTTPException, ValueError) as exc:
                error_message = f"{type(exc).__name__}: {exc}"
                continue
            error_message = f"status {status}"
            if status < 500 and status != 429:
                break
        offset = parameters.get("$offset", "count")
        raise SourceError(f"Could not fetch {dataset} at {offset}: {error_message}")


def fetch_datasets(
    spark: SparkSession, service: PagedService, request: PullRequest, run_id: int
) -> DataFrame:
    """Fetch all datasets on the executors and materialize the responses to avoid refetching.

    Raises `SourceError` if any expected records are missing. Each response includes the request's
    ``row_cap`` so that downstream ingestion can distinguish a capped trial from a full pull.
    """
    actions = (
        partial(_fetch_dataset, spark, service, dataset, request)
        for dataset in service.resources
    )
    return union_all(
        pages_df.select(
            expr(f"page_offset * {len(service.resources)} + {index} AS page_id"),
            lit(run_id).cast("bigint").alias("run_id"),
            lit(dataset).alias("dataset"),
            "page_offset",
            "fetched_at",
            lit(200).alias("http_status"),
            "body",
            lit(request.max_rows).cast("bigint").alias(ROW_CAP),
        )
        for (index, dataset), pages_df in zip(
            enumerate(service.resources), run_in_parallel(spark, *actions)
        )
    )


def _fetch_dataset(
    spark: SparkSession, service: PagedService, dataset: str, request: PullRequest
) -> DataFrame:
    """Plan page offsets from the API's record count and fetch them one wave of tasks at a time."""
    filters = {}
    if request.start_date is not None:
        filters["$where"] = (
            f"{TIME} >= '{date.fromisoformat(request.start_date)}T00:00:00'"
        )
    row_limit = request.max_rows or sys.maxsize
    expected_count = min(service.count(dataset, filters), row_limit)
    plan = _PaginationPlan(
        dataset, filters, request.page_size, expected_count, row_limit
    )
    pages_per_task = service.pages_per_task or max(
        _TASK_PAGES, _TASK_RECORDS // request.page_size
    )
    pages_per_wave = service.connections * pages_per_task
    files = []
    for start in range(0, len(plan.offsets), pages_per_wave):
        wave = plan.offsets[start : start + pages_per_wave]
        offsets_df = spark.range(
            wave.start, wave.stop, wave.step, min(service.connections, len(wave))
        )
        pages_df = offsets_df.mapInArrow(partial(service.fetch, plan), _FETCHED_SCHEMA)
        stored_df = materialize(pages_df, PAGE_FILE_OPTIONS)
        if error_message := stored_df.agg(F.min("problem")).first()[0]:
            raise SourceError(error_message)
        files += map(urllib.parse.unquote, stored_df.inputFiles())
    return spark.read.schema(_FETCHED_SCHEMA).parquet(*files)


def _parse_records(body: str) -> list[dict]:
    records = json.loads(body)
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise ValueError("the body is not an array of objects")
    return records


# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
