"""Streaming jobs for request scoring and score monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from roadrisk.jobs.score import REQUEST_ID
from roadrisk.ml.stored import StoredModel
from roadrisk.ml.verdict import with_prediction
from roadrisk.operators.evaluation import OUTCOMES, best_threshold, threshold_counts
from roadrisk.sources.published import KeyedTable, StoredTable
from roadrisk.streaming.base import StreamJob
from roadrisk.streaming.sinks import add_into, first_sightings, upsert_into


def _score_and_deduplicate(requests: DataFrame, model: StoredModel) -> DataFrame:
    """Return one prediction per request. Scoring runs first so that only scores are retained."""
    scores = model.score(requests).select(REQUEST_ID, "requested_at", "probability")
    return with_prediction(first_sightings(scores, [REQUEST_ID]), model.threshold).drop(
        "threshold"
    )


class ScoringStream(StreamJob):
    """Stores exactly one prediction per request, even with duplicate or late deliveries."""

    def __init__(self, spark: SparkSession, folder: str, model: StoredModel):
        super().__init__(spark, folder)
        self._model = model
        self._table = KeyedTable(spark, f"{folder}/answers", [REQUEST_ID])

    def sinks(self, requests: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "answers": upsert_into(
                self._table, _score_and_deduplicate(requests, self._model)
            )
        }

    def result(self) -> DataFrame:
        return self._table.read()


class DailyBandStream(StreamJob):
    """Aggregates volume and risk by day and risk band. Late requests update their event date."""

    def __init__(self, spark: SparkSession, folder: str, model: StoredModel):
        super().__init__(spark, folder)
        self._model = model
        self._table = StoredTable(spark, f"{folder}/days")

    def sinks(self, requests: DataFrame) -> dict[str, DataStreamWriter]:
        increments = _score_and_deduplicate(requests, self._model).selectExpr(
            "CAST(requested_at AS DATE) AS request_day",
            "risk_band",
            "1 AS request_count",
            "probability AS total_probability",
            "probability AS max_probability",
        )
        return {"days": add_into(self._table, increments, self._add_up)}

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("request_day", "risk_band").agg(
            expr("sum(request_count) AS request_count"),
            expr("sum(total_probability) AS total_probability"),
            expr("max(max_probability) AS max_probability"),
        )

    def result(self) -> DataFrame:
        return self._table.read().selectExpr(
            "request_day",
            "risk_band",
            "request_count",
            "total_probability / request_count AS mean_probability",
            "max_probability",
        )


class ThresholdStream(StreamJob):
    """Tracks each candidate's best threshold. State is one row of counters per candidate."""

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/thresholds", ["candidate_id"])

    def sinks(self, scores: DataFrame) -> dict[str, DataStreamWriter]:
        thresholds_df = best_threshold(
            threshold_counts(scores, ["candidate_id"])
        ).select(
            "candidate_id",
            "threshold_no",
            "threshold",
            *OUTCOMES,
            "f2",
            "recall_severe",
        )
        return {"thresholds": upsert_into(self._table, thresholds_df)}

    def result(self) -> DataFrame:
        return self._table.read()
