"""Materialise the intermediate tables of a multi-step job."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadrisk.runtime import broadcast_if_small, materialize

_ROWS_PER_FILE = 20_000


@dataclass(frozen=True)
class ScratchStore:
    """Writes each table to at most ``files`` files instead of one per shuffle partition.

    Most intermediate tables are far smaller than the corpus, so per-file commit overhead dominates.
    """

    files: int

    @classmethod
    def sized_for(cls, df: DataFrame) -> ScratchStore:
        """Create a store sized by the row count of ``df``, allowing at least one file per core."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        return cls(max(cores, math.ceil(df.count() / _ROWS_PER_FILE)))

    def table(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self.files))

    def join_side(self, df: DataFrame) -> DataFrame:
        """Coalesce ``df`` and broadcast it if its measured size is small enough."""
        return broadcast_if_small(df.coalesce(self.files))
