"""Audits of full-table resends (bootstraps): run status and reconciliation against the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.envelopes import prefilter_by_keywords, parse_headers
from rowferry.operators.rows import get_row_changes
from rowferry.operators.rules import snapshot_rules
from rowferry.operators.sequences import with_previous_non_null
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, ROW_KEY_COLUMNS

# Bootstrap change types: the start marker, data rows and the completion marker.
START = "bootstrap-start"
INSERT = "bootstrap-insert"
COMPLETE = "bootstrap-complete"


def summarize_resend_runs(feed: DataFrame) -> DataFrame:
    """Return one row per start marker, with the run's status and its row count up to the table's next marker.

    Each envelope is assigned to the run started by the preceding marker. A start marker also begins its own run.
    """
    table_key_columns = ("source_db", "source_table")
    change_type = F.col("change_type")
    parsed = parse_headers(prefilter_by_keywords(feed, [START, INSERT, COMPLETE]))
    marker = F.when(
        change_type != INSERT, F.struct("change_type", *ARRIVAL_ORDER)
    ).alias("marker")
    bootstrap_envelopes = parsed.filter(
        F.col("is_envelope") & change_type.isin(START, INSERT, COMPLETE)
    )
    events = bootstrap_envelopes.select(*table_key_columns, *ARRIVAL_ORDER, marker)
    run_assignments = with_previous_non_null(
        events, table_key_columns, ARRIVAL_ORDER, {"marker": "last_marker"}
    ).selectExpr(
        *table_key_columns,
        "stack(2, last_marker, marker, marker IS NULL, marker, NULL, false) AS (opening, closing, is_row)",
    )
    runs = (
        run_assignments.filter(F.col("opening.change_type") == START)
        .groupBy(*table_key_columns, "opening")
        .agg(F.max("closing").alias("closing"), F.count_if("is_row").alias("rows_sent"))
    )
    return runs.selectExpr(
        "opening.shard",
        "opening.log_offset",
        *table_key_columns,
        "opening.arrived_at AS started_at",
        f"nvl2(closing, if(closing.change_type = '{COMPLETE}', 'complete', 'restarted'), 'open') AS status",
        "closing.arrived_at AS ended_at",
        "rows_sent",
    )


def bootstrap_runs(spark: SparkSession, data: Locations) -> DataFrame:
    """List the bootstrap runs in the feed, with the row count and status of each.

    A run is ``complete``, was ``restarted`` by another start marker, or is still ``open``.
    """
    return summarize_resend_runs(Inputs(spark, data).read("change_feed"))


def detect_resend_drift(
    stored: DataFrame, feed: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the cells where a bootstrap row differs from the value stored just before it arrived."""
    bootstrap_changes = get_row_changes(feed, rules, stored).filter(
        F.col("change_type") == INSERT
    )
    cells_sql = (
        "inline(arrays_zip(columns, before, after)) AS (col, stored_val, source_val)"
    )
    return bootstrap_changes.selectExpr(
        *POSITION_COLUMNS, *ROW_KEY_COLUMNS, cells_sql, "row_known"
    ).filter("stored_val IS DISTINCT FROM source_val")


def bootstrap_reconcile(spark: SparkSession, data: Locations) -> DataFrame:
    """Use bootstraps as ground truth to find where the dimension tables had drifted from their source.

    Returns each cell that a bootstrap row corrected, with both values and whether the row existed in the store.
    """
    inputs = Inputs(spark, data)
    rules = snapshot_rules(inputs.read("route_rules"))
    return detect_resend_drift(
        inputs.read("dim_store"), inputs.read("change_feed"), rules
    )
