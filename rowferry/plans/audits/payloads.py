"""Source payload audits: schema drift, type inference and before-image consistency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import matches
from rowferry.operators.envelopes import parse_bodies
from rowferry.operators.joins import lookup
from rowferry.operators.records import drop_redeliveries
from rowferry.operators.routing import deduplicate_writes, to_cells, writes
from rowferry.operators.rules import snapshot_rules, usable
from rowferry.operators.sequences import with_previous_non_null
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS

MIN_FIT_PERCENT = 95
_INTEGER = r"-?(0|[1-9][0-9]{0,17})"


def detect_column_drift(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Report `status`, null or empty count, and first and last arrival per observed or configured source column."""
    envelopes = parse_bodies(feed).filter("is_envelope")
    empty_flags_sql = "transform_values(data, (name, value) -> value IS NULL OR value = '') AS emptiness"
    observed_columns = (
        drop_redeliveries(
            envelopes.selectExpr(*ARRIVAL_ORDER, "source_table", empty_flags_sql)
        )
        .selectExpr(
            "arrived_at", "source_table", "explode(emptiness) AS (col, is_empty)"
        )
        .groupBy("source_table", "col")
        .agg(
            F.count("*").alias("seen"),
            F.count_if("is_empty").alias("nulls"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
    )
    configured_columns = usable(rules).selectExpr(
        "source_table", "explode(names) AS col", "true AS is_listed"
    )
    routed_tables = usable(rules).selectExpr("source_table", "true AS is_routed")
    all_columns = lookup(
        observed_columns, routed_tables, ["source_table"], ["col"]
    ).join(configured_columns, ["source_table", "col"], "full")
    return all_columns.selectExpr(
        "source_table",
        "col",
        "if(is_listed, nvl2(seen, 'kept', 'never_seen'), if(is_routed, 'dropped', 'unrouted')) AS status",
        "coalesce(seen, 0) AS seen",
        "coalesce(nulls, 0) AS nulls",
        "first_at",
        "last_at",
    )


def payload_schema_drift(spark: SparkSession, data: Locations) -> DataFrame:
    """Compare payload columns with those configured in the rules, and report when each was first and last seen.

    A column is ``kept``, configured but ``never_seen``, ``dropped`` by its table's rule, or ``unrouted``.
    """
    inputs = Inputs(spark, data)
    return detect_column_drift(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )


def _build_type_checks(value: Column) -> dict[str, Column]:
    """Return a predicate per candidate type, in priority order, that checks whether a string parses as that type."""
    return {
        "boolean": value.isin("true", "false"),
        "bigint": matches(value, _INTEGER),
        "decimal": matches(value, rf"{_INTEGER}(\.[0-9]+)?"),
        "date": matches(value, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
        & value.try_cast("date").isNotNull(),
    }


def infer_types(cells: DataFrame) -> DataFrame:
    """Infer each sink column's type: the first matching at least `MIN_FIT_PERCENT` of non-null values, else string."""
    type_checks = _build_type_checks(F.col("val"))
    n_values = F.col("n_values")
    column_stats = cells.groupBy("sink_table", "col").agg(
        F.count("val").alias("n_values"),
        F.max(F.char_length("val")).alias("max_length"),
        *(
            F.count_if(predicate).alias(type_name)
            for type_name, predicate in type_checks.items()
        ),
    )

    def build_candidate(type_name: str, mismatch_count: Column) -> Column:
        return F.struct(
            F.lit(type_name).alias("inferred_type"), mismatch_count.alias("misfits")
        )

    candidates = [
        F.when(
            (n_values > 0) & (F.col(type_name) * 100 >= n_values * MIN_FIT_PERCENT),
            build_candidate(type_name, n_values - F.col(type_name)),
        )
        for type_name in type_checks
    ]
    inferred = column_stats.withColumn(
        "chosen",
        F.coalesce(*candidates, build_candidate("string", F.lit(0).cast("bigint"))),
    )
    return inferred.select("sink_table", "col", "n_values", "chosen.*", "max_length")


def payload_type_inference(spark: SparkSession, data: Locations) -> DataFrame:
    """Infer a data type for every string-typed dimension column from all values ever written to it.

    The types are boolean, bigint, decimal, date and string. `misfits` counts the values that a cast would lose.
    """
    inputs = Inputs(spark, data)
    routed_writes = writes(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )
    return infer_types(to_cells(deduplicate_writes(routed_writes)))


def find_before_image_mismatches(feed: DataFrame) -> DataFrame:
    """Find update before-image values that differ from the feed's last value for the same row and column.

    Most values can be checked against the row's previous payload. A column is tracked separately only
    once a payload omits it, so few values are shuffled individually.

    Updates that change the id are skipped, because their before-image belongs to another row.
    """
    source_key_columns = ("source_db", "source_table", "row_id")
    before_image_sql = "if(change_type = 'update' AND NOT map_contains_key(old, 'id'), old, map()) AS claims"
    envelopes = parse_bodies(feed, with_old=True).filter("is_envelope")
    changes = envelopes.selectExpr(
        *ARRIVAL_ORDER,
        "source_db",
        "source_table",
        "data['id'] AS row_id",
        "data",
        before_image_sql,
    )
    with_previous = with_previous_non_null(
        changes.filter("(row_id != '') IS TRUE"),
        source_key_columns,
        ARRIVAL_ORDER,
        {"data": "previous"},
    )

    tracked_columns_sql = "array_union(map_keys(claims), array_except(map_keys(previous), map_keys(data)))"
    cells = with_previous.selectExpr(
        "*", f"explode({tracked_columns_sql}) AS col"
    ).selectExpr(
        "* EXCEPT (data, claims, previous)",
        "NOT map_contains_key(data, col) AS is_left_out",
        "if(map_contains_key(previous, col), struct(previous[col] AS val), NULL) AS shown",
        "if(map_contains_key(claims, col), struct(claims[col] AS val), NULL) AS claimed",
    )
    unresolved_cells = cells.filter("is_left_out OR claimed IS DISTINCT FROM shown")
    return (
        with_previous_non_null(
            unresolved_cells,
            ["col", *source_key_columns],
            ARRIVAL_ORDER,
            {"shown": "shown_earlier"},
        )
        .withColumn("seen", F.coalesce("shown", "shown_earlier"))
        .filter("claimed != seen")
        .selectExpr(
            *POSITION_COLUMNS,
            *source_key_columns,
            "col",
            "claimed.val AS claimed_val",
            "seen.val AS seen_val",
        )
    )


def change_chain_breaks(spark: SparkSession, data: Locations) -> DataFrame:
    """Detect lost or out-of-order changes: updates whose before-image doesn't match the feed's previous values."""
    return find_before_image_mismatches(Inputs(spark, data).read("change_feed"))
