"""Full version history of dimension rows, as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.rows import get_row_changes
from rowferry.operators.rules import snapshot_rules
from rowferry.operators.sequences import RANGE_BUCKET_COLUMNS, with_row_number_and_lead
from rowferry.sinks.snapshots import publish
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER, ROW_KEY_COLUMNS
from rowferry.workspace import new_workspace_dir


def build_row_versions(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one version per write that changes its row, with the full row as JSON and its validity interval.

    A row's first write always counts as a change, since it sets the key column.
    """
    image_sql = "map_filter(map_from_arrays(columns, after), (name, value) -> value IS NOT NULL)"
    versions = get_row_changes(feed, rules).selectExpr(
        *ROW_KEY_COLUMNS,
        *ARRIVAL_ORDER,
        *RANGE_BUCKET_COLUMNS,
        f"to_json({image_sql}) AS row_json",
    )
    numbered = with_row_number_and_lead(
        versions, ROW_KEY_COLUMNS, ARRIVAL_ORDER, "version_no", "valid_to"
    )
    return numbered.selectExpr(
        *ROW_KEY_COLUMNS,
        "version_no",
        "arrived_at AS valid_from",
        "valid_to",
        "row_json",
    )


def dim_history(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write one SCD2 history table per sink, with every row version and its validity interval.

    Each version holds the full row as `row_json`, even if it came from a partial update.
    """
    inputs = Inputs(spark, data)
    versions = build_row_versions(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )
    return publish(
        versions,
        output or new_workspace_dir(spark, "dim_history"),
        folder_by="sink_table",
    )
