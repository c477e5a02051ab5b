"""Routing outputs: projected payloads and upsert statements for an external store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.statements import DEFAULT_NAMESPACE, upsert_statement
from rowferry.operators.records import drop_redeliveries, deduplicate_records
from rowferry.operators.routing import explode_payload, route, writes
from rowferry.operators.rules import snapshot_rules
from rowferry.sinks.snapshots import publish
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, ROW_KEY_COLUMNS
from rowferry.workspace import cached, new_workspace_dir


def route_project(spark: SparkSession, data: Locations) -> DataFrame:
    """Route each envelope by source table and return the payload entries its rule selects, tagged with their sink."""
    inputs = Inputs(spark, data)
    routed = route(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )
    deduplicated = drop_redeliveries(
        routed.select(*POSITION_COLUMNS, "sink_table", "payload")
    )
    return explode_payload(deduplicated, *POSITION_COLUMNS, "sink_table")


def upsert_statements(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write every routed change as an upsert statement, partitioned by sink.

    Reading the files in name order yields each key's statements in arrival order. The output is
    range-partitioned by key and arrival order, so a hot key spans several files instead of skewing one.
    """
    inputs = Inputs(spark, data)
    routed = writes(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )
    statement = upsert_statement(
        namespace, F.col("sink_table"), F.col("names"), F.col("data")
    )
    with cached(
        deduplicate_records(
            routed, "arrived_at", *ROW_KEY_COLUMNS, statement.alias("statement")
        )
    ) as statements:
        published = publish(
            statements.repartitionByRange(*ROW_KEY_COLUMNS, *ARRIVAL_ORDER),
            output or new_workspace_dir(spark, "upsert_statements"),
            folder_by="sink_table",
            sort_by=["pk", *ARRIVAL_ORDER],
        )
    return published.select(*POSITION_COLUMNS, "sink_table", "statement")
