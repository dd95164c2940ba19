"""A random forest trained with Spark aggregations and evaluated as a column expression.

Features are small integers. All trees are trained together, one level per aggregation: Spark sums the
labels by tree, node, feature and value, and picks each node's best split from the cumulative sums.
Only the chosen splits are collected, so driver memory does not depend on the size of the training table.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roomair.functions.columns import bind, prevent_inlining

# Sentinel threshold for a node that does not split; it routes every row to the left child.
_NO_SPLIT_THRESHOLD = 2**31 - 1
# Probabilities that a bootstrap sample draws a row at most 0, 1, 2, 3 and 4 times.
_POISSON_CDF = [
    sum(1 / math.e / math.factorial(k) for k in range(max_draws + 1))
    for max_draws in range(5)
]


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored as lists indexed by node id. The root is 1; node n has children 2n and 2n + 1.

    A row goes to the right child if its feature exceeds the threshold. ``shares`` holds each node's
    fraction of positive labels.
    """

    depth: int
    features: list[list[int]]
    thresholds: list[list[int]]
    shares: list[list[float]]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""
        node_probs = _nested_array_literal(self.shares, "double")
        trees = sequence(lit(0), lit(len(self.shares) - 1))

        def sum_leaf_probs(values: Column) -> Column:
            return aggregate(
                trees,
                lit(0.0),
                lambda acc, tree: acc + node_probs[tree][self.node(values, tree)],
            )

        return bind(features, sum_leaf_probs) / len(self.shares)

    def node(self, values: Column, tree: Column, depth: int | None = None) -> Column:
        """Traverse a tree and return the id of the node reached at ``depth``, by default the leaf."""
        feature = _nested_array_literal(self.features, "int")[tree]
        threshold = _nested_array_literal(self.thresholds, "int")[tree]
        steps = array_repeat(lit(0), self.depth if depth is None else depth)
        return aggregate(
            steps,
            lit(1),
            lambda node, _: 2 * node
            + (values[feature[node]] > threshold[node]).cast("int"),
        )


def _nested_array_literal(rows: list[list], element_type: str) -> Column:
    """Build a nested array literal from JSON, avoiding a call per element. Spark constant-folds the parsing."""
    return from_json(lit(json.dumps(rows)), f"array<array<{element_type}>>")


def fit_forest(
    train_df: DataFrame, n_features: int, n_trees: int = 32, depth: int = 8
) -> Forest:
    """Fit a random forest on rows of ``features`` (an array of small integers) and a boolean ``label``.

    Each tree uses its own bootstrap sample, and each node its own feature subset. Both are sampled by
    hash, with rows hashed on all columns, so the result does not depend on partitioning or retries. Rows
    with a null label are ignored. With no training rows, the forest always predicts 0.
    """
    array_size = 2 << depth
    forest = Forest(
        depth,
        *(
            [[default] * array_size for _ in range(n_trees)]
            for default in (0, _NO_SPLIT_THRESHOLD, 0.0)
        ),
    )
    uniform_draw = pmod(xxhash64("identity", "tree"), lit(1 << 30)) / (1 << 30)
    bagged_df = (
        train_df.filter(isnotnull("label"))
        .select("features", "label", xxhash64("*").alias("identity"))
        .withColumn("tree", explode(sequence(lit(0), lit(n_trees - 1))))
        .withColumn(
            "weight",
            sum(
                (uniform_draw > cumulative_prob).cast("int")
                for cumulative_prob in _POISSON_CDF
            ),
        )
        .filter("weight > 0")
    )
    for level in range(depth):
        assigned_df = bagged_df.withColumn(
            "node", prevent_inlining(forest.node(col("features"), col("tree"), level))
        )
        for tree, node, split in _find_best_splits(assigned_df, n_features).collect():
            forest.features[tree][node], forest.thresholds[tree][node] = (
                split.feature,
                split.threshold,
            )
            forest.shares[tree][2 * node : 2 * node + 2] = (
                split.first_share,
                split.second_share or 0.0,
            )
    return forest


def _find_best_splits(assigned_df: DataFrame, n_features: int) -> DataFrame:
    """Return the ``split`` that minimises Gini impurity for each non-empty node of each tree."""
    is_candidate = pmod(
        xxhash64("tree", "node", "feature"), lit(n_features)
    ) < 2 * math.sqrt(n_features)
    # Always include at least one feature so that no node is missing from the result.
    is_candidate |= col("feature") == pmod(xxhash64("tree", "node"), lit(n_features))
    histograms_df = (
        assigned_df.select(
            "tree",
            "node",
            "label",
            "weight",
            posexplode("features").alias("feature", "value"),
        )
        .filter(is_candidate)
        .groupBy("tree", "node", "feature", "value")
        .agg(
            F.sum("weight").alias("rows"),
            F.sum(col("weight") * col("label").cast("int")).alias("trues"),
        )
        .repartition("tree")
    )
    feature_window = Window.partitionBy("tree", "node", "feature")
    left_count, left_positives = (
        F.sum(name).over(feature_window.orderBy("value")) for name in ("rows", "trues")
    )
    split_stats_df = histograms_df.select(
        "tree",
        "node",
        "feature",
        "value",
        left_count.alias("first_rows"),
        (left_positives / left_count).alias("first_share"),
        (F.sum("rows").over(feature_window) - left_count).alias("second_rows"),
        try_divide(
            F.sum("trues").over(feature_window) - left_positives,
            F.sum("rows").over(feature_window) - left_count,
        ).alias("second_share"),
    )
    impurity = sum(
        expr(f"zeroifnull({side}_rows * {side}_share * (1 - {side}_share))")
        for side in ("first", "second")
    )
    # Break impurity ties in favour of not splitting.
    is_split = col("second_rows") > 0
    threshold = (
        when(is_split, col("value")).otherwise(_NO_SPLIT_THRESHOLD).alias("threshold")
    )
    candidate_split = struct(
        impurity, is_split, "feature", threshold, "first_share", "second_share"
    )
    return split_stats_df.groupBy("tree", "node").agg(
        F.min(candidate_split).alias("split")
    )
