"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014. The edge list never grows, and the number of iterations is logarithmic in the
length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillbook.operators.skew import lookup_join
from tillbook.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own. Nodes may be of any orderable type, including structs.
    """
    src, dst = map(col, edges.columns)
    checkpointer = IterationCheckpointer()
    directed_edges = checkpointer.store(
        edges.filter(src != dst).select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
    )
    while not _has_converged(directed_edges):
        directed_edges = checkpointer.store(
            _small_star(_large_star(directed_edges), keyed_like=directed_edges)
        )
    return directed_edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `root` with that node's own minimum root, if it has one."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_roots, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, keyed_like: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, _get_min_roots(edges), ["node"], keyed_like=keyed_like)
        .select(node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every `node` has exactly one edge, to a root with no outgoing edges."""
    endpoints = edges.select("node", lit(1).alias("up"), lit(0).alias("down")).unionAll(
        edges.select("root", lit(0), lit(1))
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("up") + F.max("down")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).isEmpty()
