"""DDL generation, provisioning, schema mismatch reports and migrations for sink tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.statements import (
    DEFAULT_NAMESPACE,
    add_column_statement,
    create_table_statement,
)
from rowferry.operators.catalog import (
    get_existing_definitions,
    new_tables,
    get_sink_layouts,
    with_schema_mismatches,
)
from rowferry.operators.records import deduplicate_records
from rowferry.operators.routing import route
from rowferry.operators.rules import (
    validate_rules,
    build_rule_versions,
    snapshot_rules,
    usable,
)
from rowferry.sinks.parquet_namespace import ParquetNamespace
from rowferry.sinks.snapshots import publish
from rowferry.sinks.store import DimensionStore
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ROW_KEY_COLUMNS, RULE_FIELDS
from rowferry.workspace import materialize, new_workspace_dir


def sink_ddl(
    spark: SparkSession, data: Locations, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Generate the CREATE TABLE statement for each rule in the snapshot and flag whether the rule is usable."""
    rules = validate_rules(Inputs(spark, data).read("route_rules"))
    ddl = create_table_statement(
        namespace, rules.sink_table, rules.names, rules.key_column, rules.sink_extend
    )
    return rules.filter("sink_table IS NOT NULL AND sink_columns IS NOT NULL").select(
        "rule_no", "sink_table", ddl.alias("ddl"), rules.flaw.isNull().alias("usable")
    )


def sink_provision(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Create the missing sink tables for usable rules and return the columns of all tables.

    The tables are defined in the store at `output` and created empty in `namespace` of the session catalog.
    Running `dim_sync_stream` with the same `output` populates them. Tables are never altered or dropped.
    Unusable rules are written to ``refused_rules``.
    """
    inputs = Inputs(spark, data)
    output = output or new_workspace_dir(spark, "sink_provision")
    store = DimensionStore(spark, output)
    target = ParquetNamespace(store.namespace(namespace), f"{output}/tables")
    versions = materialize(build_rule_versions(inputs.read("rule_changes")))
    publish(
        versions.filter("flaw IS NOT NULL").select("seq", *RULE_FIELDS, "flaw"),
        f"{output}/refused_rules",
    )

    catalog = store.catalog
    if catalog.log.head() is None:
        catalog.append(get_existing_definitions(inputs.read("sink_catalog")))
    catalog.append(new_tables(catalog.read(), versions))
    target.create_missing(catalog.read().filter("created_seq IS NOT NULL"))
    return catalog.read().drop("sink_extend")


def find_rejected_columns(
    feed: DataFrame, rules: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return written columns missing from `catalog`, with the reason, write and row counts, and first arrival."""
    mismatched_rules = with_schema_mismatches(usable(rules), catalog).filter(
        "size(unknown_names) > 0"
    )
    routed = route(
        feed,
        mismatched_rules,
        "unknown_names",
        "if(has_table, 'no_column', 'no_table') AS reason",
    )
    rejected_columns = F.expr(
        "array_intersect(unknown_names, map_keys(data)) AS refused"
    )
    return (
        deduplicate_records(
            routed.filter("pk IS NOT NULL"),
            "arrived_at",
            *ROW_KEY_COLUMNS,
            "reason",
            rejected_columns,
        )
        .withColumn("col", F.explode("refused"))
        .groupBy("sink_table", "col", "reason")
        .agg(
            F.count("*").alias("writes"),
            F.count_distinct("pk").alias("dim_rows"),
            F.min("arrived_at").alias("first_at"),
        )
    )


def sink_schema_rejects(spark: SparkSession, data: Locations) -> DataFrame:
    """Find the writes that the existing sink schema would reject because a table or column is missing."""
    inputs = Inputs(spark, data)
    rules = snapshot_rules(inputs.read("route_rules"))
    return find_rejected_columns(
        inputs.read("change_feed"), rules, inputs.read("sink_catalog")
    )


def generate_migrations(
    feed: DataFrame, rules: DataFrame, catalog: DataFrame, namespace: str
) -> DataFrame:
    """Generate DDL for each table or column that writes need but `catalog` lacks, with its pending cell count."""
    added_column = F.when(F.col("reason") == "no_column", F.col("col")).alias(
        "added_column"
    )
    schema_changes = (
        find_rejected_columns(feed, rules, catalog)
        .groupBy("sink_table", added_column)
        .agg(
            F.sum("writes").alias("waiting_cells"), F.min("first_at").alias("first_at")
        )
    )
    table = F.col("sink_table")
    create_ddl = create_table_statement(
        namespace, table, F.col("columns"), F.col("key_column"), F.col("sink_extend")
    )
    statement = F.coalesce(
        add_column_statement(namespace, table, F.col("added_column")), create_ddl
    )
    return schema_changes.join(get_sink_layouts(rules), "sink_table").select(
        "sink_table", statement.alias("statement"), "waiting_cells", "first_at"
    )


def sink_migrations(
    spark: SparkSession, data: Locations, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Generate the migrations needed for the sink tables to accept every write in the feed.

    The statements create missing tables and add missing columns. Columns listed in a rule but never sent
    are not added to existing tables. Nothing is executed.
    """
    inputs = Inputs(spark, data)
    rules = snapshot_rules(inputs.read("route_rules"))
    return generate_migrations(
        inputs.read("change_feed"), rules, inputs.read("sink_catalog"), namespace
    )
