"""Iterative graph algorithms on DataFrames.

Each step is a grouped min or sum and an equi-join, so skew from high-degree nodes is handled by map-side
aggregation and adaptive skew joins. Lineage is truncated by writing to shared storage.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
)

from roomair.operators.keyed import join_on
from roomair.session import materialize, new_scratch_path

_STEPS_PER_WRITE = 5


def connected_components(input_df: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), label each ``node`` with the minimum node ID in its ``component``.

    The minimum node itself is omitted. Uses the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converges in about log n
    iterations even on a long path graph.
    """
    oriented_df = input_df.filter("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges_df = materialize(oriented_df.distinct(), "components")
    while not _forms_stars(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "components")
    return edges_df.toDF("node", "component")


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_on(edges_df, _min_neighbours(edges_df, "low"), ["low"], "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_on(edges_df, _min_neighbours(edges_df, "high"), ["high"])
    endpoints_df = joined_df.select(explode(array("high", "low")), "least")
    return endpoints_df.toDF("high", "low").filter("high != low").distinct()


def _forms_stars(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("high", "low")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("end").alias("first_end")
    )
    return degrees_df.filter("first_end = 0 AND edges > 1").isEmpty()


def nearest_sources(memberships_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and ``hops``, breaking ties by lowest source ID.

    Nodes are adjacent if they share a hub in ``memberships_df`` (``node``, ``hub``) or, if it has a
    ``facing`` column, if that column pairs their hubs. The breadth-first search traverses the hubs to
    avoid generating all member pairs. ``sources_df`` must have a single column.
    """
    spark = memberships_df.sparkSession
    scratch_dir = new_scratch_path(memberships_df.sparkSession, "layers")
    memberships_df = materialize(memberships_df, "memberships")
    target_hub = col("facing" if "facing" in memberships_df.columns else "hub").alias(
        "hub"
    )
    frontier_df = sources_df.toDF("node").withColumn("source", col("node"))
    reader = spark.read.schema(frontier_df.schema)
    previous_df = frontier_df.limit(0)
    for hops in count():
        frontier_df.write.parquet(f"{scratch_dir}/hops={hops}")
        layer_df = reader.parquet(f"{scratch_dir}/hops={hops}")
        if layer_df.isEmpty():
            break
        hubs_df = (
            memberships_df.join(layer_df, "node")
            .groupBy(target_hub)
            .agg(F.min("source").alias("source"))
        )
        neighbours_df = (
            join_on(memberships_df, hubs_df, ["hub"])
            .groupBy("node")
            .agg(F.min("source").alias("source"))
        )
        # The graph is undirected, so any visited neighbour is in one of the last two BFS layers.
        frontier_df = neighbours_df.join(
            layer_df.union(previous_df), "node", "left_anti"
        )
        previous_df = layer_df
    return reader.parquet(scratch_dir).select("node", col("hops").cast("int"), "source")


def relax_offsets(edges_df: DataFrame, iterations: int) -> DataFrame:
    """Estimate an offset per ``node`` from its measured ``difference`` to each ``neighbour`` by damped Jacobi iteration.

    ``edges_df`` must contain both directions of each edge, with a ``weight``. Offsets start at 0, and each
    iteration moves them all halfway to the weighted mean of neighbour offset plus difference. The result
    also includes each node's degree (``links``) and total ``weight``.
    """
    edges_df = materialize(edges_df, "links")
    nodes_df = edges_df.groupBy("node").agg(
        F.count("*").alias("links"), F.sum("weight").alias("total")
    )
    # A self-loop carries over half of a node's previous offset, so each iteration reads the offsets only once.
    normalized_df = join_on(edges_df, nodes_df, ["node"]).selectExpr(
        "node", "neighbour", "weight / total / 2", "difference"
    )
    self_loops_df = nodes_df.select("node", "node", lit(0.5), lit(0.0))
    weights_df = materialize(
        normalized_df.union(self_loops_df).toDF(
            "node", "neighbour", "share", "difference"
        ),
        "shares",
    )

    offsets_df = nodes_df.select("node", lit(0.0).alias("offset"))
    new_offset = F.sum(col("share") * (col("offset") + col("difference"))).alias(
        "offset"
    )
    for step in range(1, iterations + 1):
        offsets_df = (
            join_on(weights_df, offsets_df.toDF("neighbour", "offset"), ["neighbour"])
            .groupBy("node")
            .agg(new_offset)
        )
        if step % _STEPS_PER_WRITE == 0:
            offsets_df = materialize(offsets_df, "offsets")
    return nodes_df.withColumnRenamed("total", "weight").join(offsets_df, "node")
