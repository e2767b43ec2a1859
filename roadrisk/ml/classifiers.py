"""Three Spark classifiers that use class weights to compensate for the rarity of severe crashes."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import ClassVar

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame

from roadrisk.errors import DataQualityError
from roadrisk.ml.blocks import (
    COPIES,
    SlotShape,
    blocks_of,
    cached,
    condense,
    encode,
    pack,
)
from roadrisk.ml.boosting import Booster, Schedule
from roadrisk.ml.ensemble import TreeEnsemble
from roadrisk.ml.forest import ForestGrower
from roadrisk.ml.newton import LogLoss, minimise
from roadrisk.ml.preprocess import fit_layout
from roadrisk.ml.slots import SlotLayout
from roadrisk.ml.trees import Bins
from roadrisk.runtime import checkpoint, run_in_parallel
from roadrisk.schema import FEATURES, KEY, LABEL, FeatureSpec

SEED = 42

_MAX_TREE_DEPTH = 30
# Target minimum and maximum rows per partition, and the default partition count for training sets
# that fall within those limits.
_FEWEST_ROWS = 4_000
_MOST_ROWS = 250_000
_USUAL_PARTITIONS = 8


@dataclass(frozen=True)
class ClassBalance:
    """Total and severe crash counts in a training set."""

    rows: int
    severe: int

    @classmethod
    def of(cls, crashes_df: DataFrame, weight: str = "1L") -> ClassBalance:
        count_exprs = weight, f"IF({LABEL} = 1, {weight}, 0)"
        return cls(
            *crashes_df.selectExpr(
                *(f"coalesce(sum({expr}), 0)" for expr in count_exprs)
            ).first()
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.severe < self.rows

    def count(self, label: int) -> int:
        return self.severe if label else self.rows - self.severe

    def balanced_weight(self, label: int) -> float:
        """Return the class weight that makes each class sum to half the row count."""
        return self.rows / (2 * self.count(label))

    def boosting_weight(self, label: int) -> float:
        """Return the non-severe to severe ratio for the severe class, and 1 otherwise."""
        return self.count(0) / self.severe if label else 1.0


def _scale_class_weights(
    weight_fn: Callable[[int], float], scale: float = 1.0
) -> tuple[float, float]:
    return scale * weight_fn(0), scale * weight_fn(1)


@dataclass(frozen=True)
class TrainingSet:
    """Training data, encoded once for all classifiers. ``vectors`` are packed in blocks.

    ``values`` holds the output of `condense`, used to compute per-column statistics.
    """

    layout: SlotLayout
    balance: ClassBalance
    vectors: DataFrame
    values: DataFrame

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        features: FeatureSpec = FEATURES,
        for_sampling: bool = True,
    ) -> TrainingSet:
        """Fit preprocessing and class weights from a single scan of the features in ``train_df``.

        Sampling is seeded per block of rows. With ``for_sampling``, partitioning and sort order
        depend only on the key and row count, so models are independent of input partitioning and
        cluster size. Classifiers that do not sample can skip this shuffle.
        """
        if for_sampling:
            row_count = train_df.count()
            preferred_partitions = min(_USUAL_PARTITIONS, row_count // _FEWEST_ROWS)
            num_partitions = max(
                2, preferred_partitions, math.ceil(row_count / _MOST_ROWS)
            )
            train_df = train_df.repartition(num_partitions, KEY).sortWithinPartitions(
                KEY
            )
        packed_df = checkpoint(pack(train_df, features))
        values_df = checkpoint(condense(packed_df, features))
        layout, balance = run_in_parallel(
            train_df.sparkSession,
            lambda: fit_layout(values_df, features, COPIES),
            lambda: ClassBalance.of(values_df, COPIES),
        )
        if not balance.has_both_classes:
            raise DataQualityError(
                f"Training needs severe and other crashes, but has {balance}"
            )
        return cls(
            layout, balance, checkpoint(encode(packed_df, features, layout)), values_df
        )

    @cached_property
    def bins(self) -> Bins:
        return Bins.learn(blocks_of(self.vectors), SlotShape.of(self.layout))

    @contextmanager
    def persisted(self) -> Iterator[None]:
        """Cache ``vectors`` across fits. The checkpoint still covers executor loss."""
        self.vectors.persist()
        try:
            yield
        finally:
            self.vectors.unpersist()


def _short_pass_task_count(data: TrainingSet, num_models: int = 1) -> int:
    """Return the task count for fits with many short passes, where task startup cost dominates."""
    return max(2, math.ceil(num_models * data.balance.rows / _MOST_ROWS))


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression, minimizing ``||w||^2 / 2 + c * sum(weighted log loss)``."""

    name: ClassVar[str] = "logistic_regression"
    draws_samples: ClassVar[bool] = False
    MAX_ITERATIONS: ClassVar[int] = 1000
    TOLERANCE: ClassVar[float] = 1e-6

    c: float = 1.0

    def solve(self, data: TrainingSet) -> tuple[np.ndarray, int]:
        """Return the coefficients (intercept first) and the number of Newton iterations."""
        loss = LogLoss(
            SlotShape.of(data.layout),
            _scale_class_weights(data.balance.balanced_weight, self.c),
        )
        with cached(blocks_of(data.vectors, _short_pass_task_count(data))) as blocks:
            return minimise(blocks, loss, self.TOLERANCE, self.MAX_ITERATIONS)

    def fit(self, data: TrainingSet) -> Model:
        (intercept, *coefficients), _ = self.solve(data)
        return LogisticRegressionModel._create_from_java_class(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            f"LogisticRegression_{uuid.uuid4().hex[:12]}",
            DenseVector(coefficients),
            float(intercept),
        )


@dataclass(frozen=True)
class Forest:
    """A class-balanced random forest. If ``depth`` is None, tree depth is capped at 30."""

    name: ClassVar[str] = "random_forest"
    draws_samples: ClassVar[bool] = True

    depth: int | None = 8
    min_leaf: int = 5
    trees: int = 200

    def fit(self, data: TrainingSet) -> Model:
        class_weights = _scale_class_weights(data.balance.balanced_weight)
        max_depth = self.depth or _MAX_TREE_DEPTH
        grower = ForestGrower(data.bins, class_weights, max_depth, self.min_leaf, SEED)
        return grower.fit(
            data.vectors.sparkSession, blocks_of(data.vectors), self.trees
        )


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees with log loss, subsampling 90% of rows and 80% of slots."""

    name: ClassVar[str] = "boosted_trees"
    draws_samples: ClassVar[bool] = True

    rate: float = 0.08
    depth: int = 6
    trees: int = 220

    def fit(self, data: TrainingSet) -> Model:
        return self.fit_each([self], data)[0]

    @staticmethod
    def fit_each(
        candidates: Sequence[Boosted], data: TrainingSet
    ) -> list[TreeEnsemble]:
        """Fit one model per candidate, sharing each pass over ``data``."""
        class_weights = _scale_class_weights(data.balance.boosting_weight)
        max_depth = max(c.depth for c in candidates)
        booster = Booster(
            data.bins,
            class_weights,
            max_depth,
            row_share=0.9,
            slot_share=0.8,
            seed=SEED,
        )
        blocks = blocks_of(data.vectors, _short_pass_task_count(data, len(candidates)))
        schedules = [Schedule(c.depth, c.trees, c.rate) for c in candidates]
        return booster.fit_each(data.vectors.sparkSession, blocks, schedules)

    def taken_from(self, ensemble: TreeEnsemble) -> Model:
        """Build this model by truncating a larger ensemble trained with the same settings."""
        return ensemble.first(self.trees)


Classifier = Logistic | Forest | Boosted

# Hyperparameter grids for model search, in tie-breaking order.
LOGISTIC_GRID = tuple(Logistic(c) for c in (0.5, 1.0, 2.0))
FOREST_GRID = tuple(Forest(*params) for params in product((8, 14, None), (1, 5)))
BOOSTED_GRID = tuple(
    Boosted(*params) for params in product((0.05, 0.08), (4, 6), (220, 300))
)
FULL_GRID = LOGISTIC_GRID + FOREST_GRID + BOOSTED_GRID
