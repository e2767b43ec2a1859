"""Fit imputation, scaling and one-hot encoding on training data, and encode crashes as vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from roadrisk.functions.sql import literal, literals, quote_identifier
from roadrisk.ml.slots import (
    CATEGORY_PREFIX,
    MAX_LAYOUT_BYTES,
    NUMERIC_PREFIX,
    Slot,
    SlotLayout,
)
from roadrisk.operators.cleaning import require_columns
from roadrisk.operators.frequencies import fill_unknown, most_frequent, value_counts
from roadrisk.operators.ordering import number_rows
from roadrisk.operators.profile import compute_column_stats
from roadrisk.operators.quantiles import exact_quantiles
from roadrisk.runtime import (
    BROADCAST_BYTES,
    checkpoint,
    collect_with_byte_limit,
    run_in_parallel,
    estimate_row_bytes,
    create_small_df,
)
from roadrisk.schema import FEATURES, UNKNOWN, FeatureSpec


def _compute_moments(
    train_df: DataFrame, columns: Sequence[str], weight_col: str | None
) -> list[Row]:
    """Return each column's non-null fraction, mean, variance and whether it is constant."""
    non_null_fraction_sql = "try_divide(count({c}), count(*))"
    mean_sql = "avg({c})"
    variance_sql = "var_pop({c})"
    if weight_col:
        count_sql = f"sum(nvl2({{c}}, {weight_col}, 0))"
        non_null_fraction_sql = f"try_divide({count_sql}, sum({weight_col}))"
        mean_sql = f"try_divide(sum({weight_col} * {{c}}), {count_sql})"
        means = compute_column_stats(train_df, columns, mean=mean_sql).collect()
        mean_fields = (
            f"double({literal(mean)}) AS {quote_identifier(name)}"
            for name, mean in means
        )
        train_df = train_df.selectExpr(
            "*", f"struct({', '.join(mean_fields)}) AS _means"
        )
        variance_sql = (
            f"try_divide(sum({weight_col} * pow({{c}} - _means.{{c}}, 2)), {count_sql})"
        )
    return compute_column_stats(
        train_df,
        columns,
        present=f"coalesce({non_null_fraction_sql}, 0D)",
        mean=f"coalesce({mean_sql}, 0D)",
        variance=f"coalesce({variance_sql}, 0D)",
        is_constant="min({c}) <=> max({c})",
    ).collect()


def fit_numeric_slots(
    train_df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> list[Slot]:
    """Fit exact median imputation and each imputed column's mean and population standard deviation.

    Imputed values are all equal, so their effect on the moments can be derived from their count.
    This allows medians and moments to be computed in parallel.
    """
    if not columns:
        return []
    medians, moments = run_in_parallel(
        train_df.sparkSession,
        lambda: exact_quantiles(
            train_df, columns, {"median": 0.5}, weight_col
        ).collect(),
        lambda: _compute_moments(train_df, columns, weight_col),
    )
    fill_values = {row.feature: row.median or 0.0 for row in medians}
    slots = []
    for name, non_null_fraction, mean, variance, is_constant in moments:
        fill_value = fill_values[name]
        delta = mean - fill_value
        stddev = (
            non_null_fraction * variance
            + non_null_fraction * (1 - non_null_fraction) * delta * delta
        ) ** 0.5
        center, scale = (
            (fill_value, 1.0)
            if is_constant
            else (fill_value + non_null_fraction * delta, stddev or 1.0)
        )
        slots.append(Slot(NUMERIC_PREFIX + name, name, None, fill_value, center, scale))
    return slots


def fit_category_slots(
    train_df: DataFrame,
    columns: Sequence[str],
    null_as_level: bool = False,
    weight_col: str | None = None,
) -> list[Slot]:
    """Create one slot per observed category, sorted by code point.

    Nulls map to ``UNKNOWN`` if ``null_as_level`` is set, and to the feature's mode otherwise.
    """
    if not columns:
        return []
    filled_df = fill_unknown(train_df, columns) if null_as_level else train_df
    counts_df = value_counts(filled_df, columns, weight=weight_col)
    counts_by_feature: dict[str, dict[str, int]] = {name: {} for name in columns}
    for row in collect_with_byte_limit(
        checkpoint(counts_df), MAX_LAYOUT_BYTES, "categories to encode"
    ):
        counts_by_feature[row.feature][row.category] = row.crash_count
    slots = []
    for name, counts in counts_by_feature.items():
        levels = sorted(counts)
        fill_value = (
            UNKNOWN if null_as_level else max(levels, key=counts.get, default=None)
        )
        slots += [
            Slot(f"{CATEGORY_PREFIX}{name}_{v}", name, v, float(v == fill_value))
            for v in levels
        ]
    return slots


def fit_layout(
    train_df: DataFrame, features: FeatureSpec = FEATURES, weight_col: str | None = None
) -> SlotLayout:
    """Fit a layout of numeric slots followed by category slots, using only the training data.

    ``weight_col`` optionally names a column of frequency weights.
    """
    numeric_slots, category_slots = run_in_parallel(
        train_df.sparkSession,
        lambda: fit_numeric_slots(train_df, features.numeric, weight_col),
        lambda: fit_category_slots(
            train_df, features.categorical, features.null_as_level, weight_col
        ),
    )
    return SlotLayout((*numeric_slots, *category_slots))


def build_slot_table(
    train_df: DataFrame, features: FeatureSpec = FEATURES
) -> DataFrame:
    """Return the `fit_layout` slots and their training row counts as a DataFrame of any size."""
    row_count = train_df.count()
    if features.null_as_level:
        train_df = fill_unknown(train_df, features.categorical)
    counts_df = checkpoint(value_counts(train_df, features.categorical))
    feature_stats_df = counts_df.groupBy("feature").agg(
        expr(f"{row_count} - sum(crash_count) AS nulls"),
        expr("min(struct(-crash_count, category)).category AS mode"),
    )
    category_slots_df = counts_df.join(
        broadcast(feature_stats_df), "feature"
    ).selectExpr(
        f"concat('{CATEGORY_PREFIX}', feature, '_', category) AS slot_name",
        "feature",
        "category",
        "crash_count + IF(category = mode, nulls, 0) AS train_count",
    )
    numeric_slots_df = create_small_df(
        train_df.sparkSession,
        (
            {
                "slot_name": NUMERIC_PREFIX + name,
                "feature": name,
                "train_count": row_count,
            }
            for name in features.numeric
        ),
        "slot_name string, feature string, category string, train_count bigint",
    )
    feature_order = expr(
        f"array_position(array({literals(features.columns)}), feature)"
    )
    slots_df, _ = number_rows(
        numeric_slots_df.unionByName(category_slots_df), [feature_order, "category"]
    )
    return slots_df.selectExpr("int(row_no) AS slot_no", *numeric_slots_df.columns)


def assemble(
    df: DataFrame, train_df: DataFrame, features: FeatureSpec = FEATURES
) -> DataFrame:
    """Scale numeric features and replace categorical ones with ``active_slots`` and ``slot_count``.

    Categories are joined to the output of `build_slot_table` and never collected to the driver, so
    cardinality is unlimited. Each feature's lookup table is broadcast if it is small. Otherwise the
    rows are shuffled by category, and Spark splits skewed partitions.
    """
    numeric_layout, slots_df = run_in_parallel(
        df.sparkSession,
        lambda: SlotLayout(tuple(fit_numeric_slots(train_df, features.numeric))),
        lambda: build_slot_table(train_df, features)
        .filter("category IS NOT NULL")
        .drop("slot_name"),
    )
    feature_stats_df = slots_df.groupBy("feature").agg(
        expr("min(struct(-train_count, slot_no)).slot_no"),
        count("*"),
        F.sum(estimate_row_bytes(slots_df)),
    )
    if features.null_as_level:
        df = fill_unknown(df, features.categorical)
    keep_columns = df.drop(*features.categorical).columns
    active_slot_exprs = ["int(NULL)"]
    slot_count = len(numeric_layout)
    for name, mode_slot, cardinality, size_bytes in sorted(
        feature_stats_df.collect(), key=lambda row: row[1]
    ):
        lookup_df = slots_df.filter(col("feature") == name).select(
            "category", "slot_no"
        )
        lookup_df = lookup_df.toDF(name, f"_slot_{mode_slot}")
        df = df.join(
            broadcast(lookup_df) if size_bytes <= BROADCAST_BYTES else lookup_df,
            name,
            "left",
        )
        active_slot_exprs.append(
            f"IF({quote_identifier(name)} IS NULL, {mode_slot}, _slot_{mode_slot})"
        )
        slot_count += cardinality
    return df.selectExpr(
        *(
            (
                f"{numeric_layout.scaled(c)} {quote_identifier(c)}"
                if c in numeric_layout.numeric
                else quote_identifier(c)
            )
            for c in keep_columns
        ),
        f"array_compact(array({', '.join(active_slot_exprs)})) AS active_slots",
        f"{slot_count} AS slot_count",
    )


def impute_modes(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute null categories with the training mode and add a per-row ``filled_count``."""
    mode_rows = most_frequent(value_counts(train_df, columns), 1).collect()
    modes = {row.feature: row.category for row in mode_rows}
    null_count_sql = " + ".join(
        ["0", *(f"int({quote_identifier(name)} IS NULL)" for name in modes)]
    )
    imputed_columns = {
        c: expr(f"coalesce({quote_identifier(c)}, {literal(mode)})")
        for c, mode in modes.items()
    }
    return df.withColumns({**imputed_columns, "filled_count": expr(null_count_sql)})


def summarize_scaling(df: DataFrame, layout: SlotLayout, by: str) -> DataFrame:
    """Report the imputed null count and scaled min and max for each numeric feature and group."""

    def build_summary_sql(slot: Slot) -> str:
        scaled_sql = layout.scaled(slot.feature)
        return f"""struct(
            {literal(slot.feature)} AS feature, {by}, {literal(slot.fill)} AS fill,
            {literal(slot.center)} AS center, {literal(slot.spread)} AS spread,
            count(*) - count({quote_identifier(slot.feature)}) AS filled_count,
            min({scaled_sql}) AS scaled_min, max({scaled_sql}) AS scaled_max)"""

    summaries_sql = ", ".join(
        build_summary_sql(layout.slots[slot_index])
        for slot_index in layout.numeric.values()
    )
    return (
        df.groupBy(by)
        .agg(expr(f"array({summaries_sql}) AS effects"))
        .selectExpr("inline(effects)")
    )


class SlotEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Add a sparse ``features`` vector using a fitted layout. Unseen categories encode as zeros."""

    slots = Param(
        Params._dummy(), "slots", "the layout as JSON", TypeConverters.toString
    )

    def __init__(self, layout: SlotLayout | None = None):
        super().__init__()
        if layout is not None:
            self._set(slots=layout.to_json())

    def layout(self) -> SlotLayout:
        return SlotLayout.from_json(self.getOrDefault(self.slots))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = self.layout()
        require_columns(dataset, layout.features.columns, "the rows to encode")
        scaled_columns = {
            f"_scaled_{name}": expr(layout.scaled(name)) for name in layout.numeric
        }
        encoded_df = dataset.withColumns(scaled_columns)
        input_columns = list(scaled_columns)
        if layout.levels:
            indexed_levels = enumerate(layout.levels.values())
            vocabulary = [
                f"{index}:{level}"
                for index, levels in indexed_levels
                for level in levels
            ]
            categories_sql = f"array({', '.join(map(layout.filled, layout.levels))})"
            tokens = expr(
                f"transform({categories_sql}, (level, number) -> number || ':' || level)"
            )
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "_tokens", "_one_hot"
            )
            encoded_df = vectorizer.transform(encoded_df.withColumn("_tokens", tokens))
            input_columns.append("_one_hot")
        assembled_df = VectorAssembler(
            inputCols=input_columns, outputCol="features"
        ).transform(encoded_df)
        # Drop VectorAssembler's per-slot metadata, which would ship with every task on every pass.
        size_metadata = {"ml_attr": {"num_attrs": len(layout)}}
        return assembled_df.drop("_tokens", *input_columns).withMetadata(
            "features", size_metadata
        )
