"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
and even a long chain converges in a number of iterations that is logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's smallest parent, if it has one.

    The join key can be heavily skewed. Spark splits a skewed key only if neither side of the join ends in an aggregate.
    """
    min_parents = materialize(
        edges.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("lowest")
        )
    )
    return edges.join(min_parents, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _run_small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and all its other parents, to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    relinked = edges.join(min_parents, "node").selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return relinked.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, has_parent)"
    )
    degrees = endpoints.groupBy("member").agg(
        (F.bool_or("has_parent") & (F.count("*") > 1)).alias("unsettled")
    )
    return degrees.filter("unsettled").isEmpty()


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted."""
    oriented = links.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    edges = materialize(oriented.filter("node != parent").distinct())
    while not _has_converged(edges):
        edges = materialize(_run_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
