"""Scoring with models that are stored as tables of slots and tree nodes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadrisk.errors import MissingInputError
from roadrisk.files import HadoopFileSystem
from roadrisk.functions.scores import sigmoid
from roadrisk.functions.sql import constant_array, literal
from roadrisk.ml.contributions import Contributions
from roadrisk.ml.slots import MAX_LAYOUT_BYTES, Slot, SlotLayout
from roadrisk.ml.verdict import with_prediction
from roadrisk.runtime import collect_with_byte_limit, create_small_df
from roadrisk.schema import FEATURES, FeatureSpec

# The stored model's tables do not include its intercept or decision threshold.
STORED_INTERCEPT = -1.5
STORED_THRESHOLD = 0.7000000000000002

MAX_TREE_BYTES = 128 << 20

_SLOT_SCHEMA = """slot_no bigint, slot_name string, feature string, category string,
    fill double, center double, spread double, coefficient double, importance double"""


@dataclass(frozen=True)
class StoredModel:
    """A linear model over slots, with a tree model's feature importances for the same slots."""

    linear: Contributions
    importance: Contributions
    intercept: float = STORED_INTERCEPT
    threshold: float = STORED_THRESHOLD

    @classmethod
    def load(cls, slots_df: DataFrame, features: FeatureSpec = FEATURES) -> StoredModel:
        rows = collect_with_byte_limit(slots_df, MAX_LAYOUT_BYTES, "slots")
        rows.sort(key=lambda row: row.slot_no)
        if not rows:
            raise MissingInputError("The stored model has no slots")
        layout = SlotLayout(
            tuple(
                Slot(
                    row.slot_name,
                    row.feature,
                    None if row.feature in features.numeric else row.category,
                    row.fill,
                    row.center,
                    row.spread,
                )
                for row in rows
            )
        )
        return cls(
            Contributions(layout, [row.coefficient for row in rows]),
            Contributions(layout, [row.importance for row in rows]),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> StoredModel:
        """Read a model written to ``path`` by `save`."""
        model = cls.load(spark.read.parquet(f"{path}/slots"))
        settings = HadoopFileSystem(spark, path).read_marker(f"{path}/settings.json")
        return cls(model.linear, model.importance, **settings)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the slot table as Parquet and the intercept and threshold as JSON."""
        slot_weights = zip(
            self.linear.layout.slots, self.linear.weights, self.importance.weights
        )
        rows = (
            (i, *astuple(slot), *weights)
            for i, (slot, *weights) in enumerate(slot_weights)
        )
        create_small_df(spark, rows, _SLOT_SCHEMA).write.parquet(f"{path}/slots")
        settings = {"intercept": self.intercept, "threshold": self.threshold}
        HadoopFileSystem(spark, path).write_marker(f"{path}/settings.json", settings)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and the prediction columns, keeping the linear contributions."""
        probability = sigmoid(f"{literal(self.intercept)} + {self.linear.total()}")
        scored_df = self.linear.attach(df).withColumn("probability", expr(probability))
        return with_prediction(scored_df, self.threshold)


@dataclass(frozen=True)
class StoredTrees:
    """Boosted trees as flat arrays. Root nodes come first, and each leaf points to itself."""

    layout: SlotLayout
    tree_count: int
    depth: int
    slot: Sequence[int]
    amount: Sequence[float]
    below: Sequence[int]
    otherwise: Sequence[int]

    @classmethod
    def load(cls, nodes_df: DataFrame, layout: SlotLayout) -> StoredTrees:
        nodes = collect_with_byte_limit(nodes_df, MAX_TREE_BYTES, "tree nodes")
        if not nodes:
            raise MissingInputError("The stored model has no trees")
        nodes.sort(key=lambda node: (node.node_no, node.tree_no))
        node_indices = {
            (node.tree_no, node.node_no): index for index, node in enumerate(nodes)
        }
        slot_indices = {
            slot.slot_name: index for index, slot in enumerate(layout.slots)
        }

        def get_child_indices(offset: int) -> list[int]:
            return [
                node_indices[
                    n.tree_no, n.node_no if n.is_leaf else 2 * n.node_no + offset
                ]
                for n in nodes
            ]

        return cls(
            layout,
            tree_count=sum(node.node_no == 0 for node in nodes),
            depth=(nodes[-1].node_no + 1).bit_length() - 1,
            slot=[
                0 if node.is_leaf else slot_indices[node.slot_name] for node in nodes
            ],
            amount=[node.amount for node in nodes],
            below=get_child_indices(1),
            otherwise=get_child_indices(2),
        )

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """Return the ``margin`` and ``probability`` of each row, identified by its unique ``key``.

        Trees are traversed with array lookups, so the generated code stays small for any number
        of trees. Leaf values are summed map-side, before the shuffle.
        """
        features = self.layout.features.columns
        roots = f"explode({constant_array(range(self.tree_count), 'int')}) AS node"
        traversal_df = self.layout.locate(df).selectExpr(
            key, "slot_places", "slot_values", roots
        )

        feature_indices = (
            features.index(self.layout.slots[index].feature) for index in self.slot
        )
        feature, slot, left_child, right_child = (
            f"{constant_array(indices, 'int')}[node]"
            for indices in (feature_indices, self.slot, self.below, self.otherwise)
        )
        node_value = f"{constant_array(self.amount, 'double')}[node]"
        slot_value = f"IF(slot_places[{feature}] = {slot}, slot_values[{feature}], 0D)"
        next_node = expr(
            f"IF({slot_value} < {node_value}, {left_child}, {right_child})"
        )
        for _ in range(self.depth):
            traversal_df = traversal_df.withColumn("node", next_node)
        margins_df = traversal_df.groupBy(key).agg(expr(f"sum({node_value}) AS margin"))
        return margins_df.withColumn("probability", expr(sigmoid("margin")))
