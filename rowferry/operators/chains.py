"""Traversal of arbitrarily long link chains, such as parent references or successive key changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.joins import lookup
from rowferry.workspace import materialize


def follow_links(
    links: DataFrame, scope: Sequence[str] = (), with_path: bool = False
) -> DataFrame:
    """Follow `target` from each `node` in `links`, within the same `scope`, to a target with no outgoing link.

    Adds `ends`, which is false for paths that enter a cycle. For all other paths, `last` is the terminal
    node and `hops` is the number of links followed. `with_path` adds `path`, an array of all
    targets visited.

    Uses pointer jumping: each iteration joins unfinished paths to the paths starting at their last node, so a
    chain of n links takes about log2(n) iterations. Once an iteration finishes no path, only cycles remain.
    """
    paths = links.selectExpr(
        "*", "target AS last", "bigint(1) AS hops", "false AS ends"
    )
    paths = materialize(
        paths.withColumn("path", F.array("target")) if with_path else paths
    )
    finished = paths.limit(0)
    unfinished_count = paths.count()
    while unfinished_count:
        extended = materialize(_extend_paths(paths, finished.unionByName(paths), scope))
        finished = finished.unionByName(extended.filter("ends"))
        paths = extended.filter("NOT ends")
        previous_count = unfinished_count
        unfinished_count = paths.count()
        if unfinished_count == previous_count:
            break
    return finished.unionByName(paths)


def _extend_paths(
    paths: DataFrame, all_paths: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Extend each path with the path starting at its `last` node, or mark it finished if there is none."""
    update_exprs = {
        "last": "nvl2(onward, onward.last, last)",
        "hops": "hops + coalesce(onward.hops, 0)",
        "ends": "coalesce(onward.ends, true)",
    }
    if "path" in paths.columns:
        update_exprs["path"] = "coalesce(concat(path, onward.path), path)"
    next_paths = all_paths.selectExpr(
        *scope, "node AS last", f"struct({', '.join(update_exprs)}) AS onward"
    )
    joined = lookup(paths, next_paths, [*scope, "last"], ["node"])
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in update_exprs.items()}
    ).drop("onward")
