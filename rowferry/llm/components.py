"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.storage import stored, storing_result

_DESCENDING_EDGE_EXPRS = ("greatest(a, b) AS node", "least(a, b) AS target")


@storing_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to the smallest ID in its component (`root`), given integer edges (`a`, `b`) in `links`.

    In each iteration, every node selects its smallest neighbor as its parent. The parent edge is redirected to the
    grandparent (pointer jumping), which halves tree heights. Every other edge is redirected to its endpoints' parents,
    which merges trees. No task holds a node's adjacency list in memory, so node degree is not limited.
    """
    edges_df = stored(
        links.filter("a != b").selectExpr(*_DESCENDING_EDGE_EXPRS, "true AS moved")
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = stored(
            edges_df.groupBy("node").agg(F.min("target").alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("target", "next"), "target", "left"
        )
        redirected_df = joined_df.selectExpr(
            "IF(target = parent, node, parent) AS a",
            "coalesce(next, target) AS b",
            "target != parent OR next IS NOT NULL AS moved",
        )
        next_edges_df = redirected_df.filter("a != b").selectExpr(
            *_DESCENDING_EDGE_EXPRS, "moved"
        )
        edges_df = stored(
            next_edges_df.groupBy("node", "target").agg(F.max("moved").alias("moved"))
        )
    return edges_df.select("node", F.col("target").alias("root"))
