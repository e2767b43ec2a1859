"""Streaming ingestion of paginated API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from roadrisk.sources.pages import (
    PAGE,
    PAGE_FILE_OPTIONS,
    RESPONSE,
    page_index,
    with_records,
)
from roadrisk.sources.published import KeyedTable
from roadrisk.sources.tables import SCHEMAS
from roadrisk.streaming.base import StreamJob
from roadrisk.streaming.sinks import upsert_into


class PageLanding(StreamJob):
    """Selects one valid response per page and quarantines invalid responses.

    Records are append-only. A narrow index tracks the selected response for each page, so a
    better response that arrives late supersedes it by updating a single index row.
    """

    @property
    def _index(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/index", PAGE)

    def sinks(self, responses: DataFrame) -> dict[str, DataStreamWriter]:
        classified_df = with_records(responses).withColumns(
            {
                "body": expr("IF(records IS NULL, body, NULL)"),
                "verdict": expr("IF(records IS NULL, 'quarantined', 'landed')"),
            }
        )
        writer = classified_df.writeStream.format("parquet").partitionBy("verdict")
        return {
            "responses": writer.options(
                path=f"{self.folder}/responses", **PAGE_FILE_OPTIONS
            ),
            "index": upsert_into(self._index, page_index(responses)),
        }

    def result(self) -> DataFrame:
        """Return the index of total, invalid and selected responses for each page."""
        return self._index.read()

    def pages(self) -> DataFrame:
        """Return the ``records`` of the currently selected response for each page."""
        selected_df = self._responses("landed").join(
            self.result(), RESPONSE, "left_semi"
        )
        return selected_df.select(*PAGE, "page_id", "records")

    def quarantined(self) -> DataFrame:
        """Return the invalid responses as received."""
        return self._responses("quarantined").drop("records")

    def _responses(self, verdict: str) -> DataFrame:
        schema = (
            f"{SCHEMAS['api_pages']}, records array<map<string,string>>, verdict string"
        )
        responses = self.spark.read.schema(schema).parquet(f"{self.folder}/responses")
        return responses.filter(col("verdict") == verdict).drop("verdict")
