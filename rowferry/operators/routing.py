"""Routing: join each envelope to its table's rule, project the configured columns and extract the primary key.

`rules` is either a snapshot with one rule per source table, or the output of `build_rule_versions`, in
which case each record joins to the rule that was active at its arrival time. Neither shuffles the
records as long as the rules are small enough to broadcast.

A routed envelope with a primary key is a *write*, and its configured payload entries are its *cells*.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import empty_as_null
from rowferry.operators.envelopes import (
    envelope_error_reason,
    prefilter_by_tables,
    parse_bodies,
)
from rowferry.operators.joins import lookup
from rowferry.operators.records import drop_redeliveries
from rowferry.operators.rules import usable
from rowferry.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, ROW_KEY_COLUMNS

# The value of the rule's key column in the payload; null if it is missing, null or empty.
KEY_VALUE = "nullif(data[key_column], '')"

_RULE_ACTIVE_CONDITION = (
    "valid_from <= arrived_at AND (valid_to IS NULL OR arrived_at < valid_to)"
)


def with_rule(
    records: DataFrame, rules: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each parsed record to its applicable rule and add that rule's `columns`."""
    row_id_columns = POSITION_COLUMNS if "log_offset" in records.columns else ["body"]
    if "valid_from" not in rules.columns:
        return lookup(
            records,
            rules.selectExpr("source_table", *columns),
            ["source_table"],
            row_id_columns,
            how,
        )
    versions = rules.selectExpr("source_table", "valid_from", "valid_to", *columns)
    return lookup(
        records,
        versions,
        ["source_table"],
        row_id_columns,
        how,
        F.expr(_RULE_ACTIVE_CONDITION),
    ).drop("valid_from", "valid_to")


def _project(
    parsed: DataFrame, rules: DataFrame, how: str, rule_columns: Sequence[str]
) -> DataFrame:
    return with_rule(
        parsed, usable(rules), ["sink_table", "names", "key_column", *rule_columns], how
    ).selectExpr(
        "*",
        "map_filter(data, (name, value) -> array_contains(names, name)) AS payload",
        f"{KEY_VALUE} AS pk",
    )


def route(
    records: DataFrame, rules: DataFrame, *rule_columns: str, with_old: bool = False
) -> DataFrame:
    """Parse raw records and return the envelopes that match a valid rule, with `sink_table`, `payload` and `pk`.

    `payload` holds the configured columns, and `pk` may be null. Redeliveries are not deduplicated.
    """
    envelopes = parse_bodies(
        prefilter_by_tables(records, usable(rules)), with_old
    ).filter("is_envelope")
    return _project(envelopes, rules, "inner", rule_columns)


def writes(records: DataFrame, rules: DataFrame, with_old: bool = False) -> DataFrame:
    """Like `route`, but return only the envelopes with a non-null primary key."""
    return route(records, rules, with_old=with_old).filter("pk IS NOT NULL")


def route_and_validate(
    parsed: DataFrame, rules: DataFrame, *rule_columns: str
) -> DataFrame:
    """Route all parsed records with a non-null body and add a rejection `reason`.

    `reason` is null for writes, and for envelopes that match no valid rule.
    """
    missing_key_reason = F.expr("""
        CASE WHEN sink_table IS NOT NULL AND pk IS NULL
             THEN if(arrays_overlap(map_keys(data), names), 'no_pk', 'empty_payload') END
    """)
    projected = _project(parsed.filter("body IS NOT NULL"), rules, "left", rule_columns)
    return projected.withColumn(
        "reason", F.coalesce(envelope_error_reason(), missing_key_reason)
    )


def deduplicate_writes(routed_writes: DataFrame, *columns: str) -> DataFrame:
    """Drop redelivered writes, selecting the arrival order columns, row key, `payload` and `columns`."""
    return drop_redeliveries(
        routed_writes.selectExpr(*ARRIVAL_ORDER, *ROW_KEY_COLUMNS, "payload", *columns)
    )


def explode_payload(routed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `payload` entry, with `columns` (names or SQL expressions) followed by `col` and `val`.

    If the full `data` map is available, it is exploded instead and filtered afterwards, because that
    supports codegen and `map_filter` doesn't. Using `explode_outer` stops the optimizer from adding
    an empty-map filter, which would recompute `data`.
    """
    if "data" not in routed.columns:
        return routed.selectExpr(*columns, "explode(payload) AS (col, val)")
    entries = routed.selectExpr(*columns, "names", "explode_outer(data) AS (col, val)")
    return entries.filter("array_contains(names, col)").drop("names")


def to_cells(routed_writes: DataFrame, *columns: str) -> DataFrame:
    """Explode writes into cells: `sink_table`, `pk`, `columns`, `col` and `val`. Empty strings become null."""
    return explode_payload(routed_writes, *ROW_KEY_COLUMNS, *columns).withColumn(
        "val", empty_as_null(F.col("val"))
    )
