"""Relationships between dimension rows: foreign keys, hierarchies and primary key changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.chains import follow_links
from rowferry.operators.latest import latest
from rowferry.operators.routing import writes
from rowferry.operators.rows import get_current_rows
from rowferry.operators.rules import snapshot_rules
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER
from rowferry.workspace import materialize

# The shop's foreign keys, as (table, column, referenced table).
SHOP_FOREIGN_KEYS = (
    ("dim_sku", "product_id", "dim_product"),
    ("dim_sku", "brand_id", "dim_brand"),
    ("dim_sku", "category_id", "dim_category"),
    ("dim_product", "brand_id", "dim_brand"),
    ("dim_category", "parent_id", "dim_category"),
    ("dim_member", "area_id", "dim_area"),
)


def find_orphaned_references(
    stored: DataFrame,
    feed: DataFrame,
    rules: DataFrame,
    foreign_keys: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Return the foreign key values that match no current row, with the number of rows referencing each.

    Values are aggregated before the join, so a hot key is looked up only once.
    """
    sinks, columns, target_tables = zip(*foreign_keys)
    rows = materialize(
        get_current_rows(
            stored, feed, rules, sorted({*sinks, *target_tables}), sorted(set(columns))
        )
    )
    reference_structs = [
        F.struct(
            F.lit(column).alias("col"),
            F.when(F.col("sink_table") == sink, F.col(column)).alias("missing_pk"),
            F.lit(target_table).alias("target_table"),
        )
        for sink, column, target_table in foreign_keys
    ]
    referenced_keys = (
        rows.select("sink_table", "pk", F.inline(F.array(*reference_structs)))
        .filter("missing_pk IS NOT NULL")
        .groupBy("sink_table", "col", "missing_pk", "target_table")
        .agg(F.count("*").alias("dim_rows"), F.min("pk").alias("first_pk"))
    )
    existing_keys = rows.selectExpr("sink_table AS target_table", "pk AS missing_pk")
    return referenced_keys.join(
        existing_keys, ["target_table", "missing_pk"], "left_anti"
    ).select(referenced_keys.columns)


def dim_orphan_references(spark: SparkSession, data: Locations) -> DataFrame:
    """Find orphaned foreign keys in the shop's dimension tables.

    Returns one row per missing key and referencing column, with the number of referencing rows.
    """
    inputs = Inputs(spark, data)
    rules = snapshot_rules(inputs.read("route_rules"))
    return find_orphaned_references(
        inputs.read("dim_store"), inputs.read("change_feed"), rules, SHOP_FOREIGN_KEYS
    )


def flatten_hierarchy(nodes: DataFrame) -> DataFrame:
    """Classify each `node` as ``rooted``, ``orphan`` or ``cycle``, and compute the path of rooted nodes.

    `target` holds the node's parent, which is null for a root. A traversal that ends at null has
    therefore reached a root, while one that ends at any other value has hit a missing parent.
    """
    status = "CASE WHEN NOT ends THEN 'cycle' WHEN last IS NULL THEN 'rooted' ELSE 'orphan' END AS status"
    lineage = "if(ends AND last IS NULL, reverse(array_compact(array_prepend(path, node))), NULL) AS lineage"
    return (
        follow_links(nodes, with_path=True)
        .selectExpr("node", status, lineage)
        .selectExpr(
            "node",
            "status",
            "lineage[0] AS root_id",
            "array_size(lineage) - 1 AS depth",
            "array_join(lineage, '/') AS id_path",
        )
    )


def category_paths(spark: SparkSession, data: Locations) -> DataFrame:
    """Flatten a category hierarchy of any depth, flagging missing parents and cycles.

    ``rooted`` categories get a depth and a path. The rest are marked ``orphan`` or ``cycle`` based on their ancestry.
    """
    inputs = Inputs(spark, data)
    rules = snapshot_rules(inputs.read("route_rules"))
    rows = get_current_rows(
        inputs.read("dim_store"),
        inputs.read("change_feed"),
        rules,
        ["dim_category"],
        ["parent_id"],
    )
    paths = flatten_hierarchy(rows.selectExpr("pk AS node", "parent_id AS target"))
    return paths.withColumnRenamed("node", "category_id")


def find_key_changes(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each superseded primary key (`node`) to the key that an update changed it to (`target`).

    Every write marks its own key as active, and an update that changes the key also marks the old
    one as superseded. The latest event per key wins, so reused keys are excluded.
    """
    old_key_expr = "if(change_type = 'update' AND old[key_column] NOT IN ('', pk), old[key_column], NULL)"
    events = writes(feed, rules, with_old=True).selectExpr(
        "sink_table",
        *ARRIVAL_ORDER,
        f"stack(2, pk, NULL, {old_key_expr}, pk) AS (node, target)",
    )
    latest_events = latest(
        events.filter("node IS NOT NULL"), ["sink_table", "node"], ARRIVAL_ORDER
    )
    return latest_events.filter("target IS NOT NULL").select(
        "sink_table", "node", "target"
    )


def key_move_resolve(spark: SparkSession, data: Locations) -> DataFrame:
    """Find stale rows left by primary key changes and resolve each chain of changes to the current key."""
    inputs = Inputs(spark, data)
    key_changes = find_key_changes(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )
    return follow_links(key_changes, scope=["sink_table"]).selectExpr(
        "sink_table",
        "node AS old_pk",
        "target AS next_pk",
        "last AS final_pk",
        "int(hops) AS hops",
    )
