"""Routing rules, which map each source table to a sink table, a primary key and a column list.

Rules come as a snapshot (one row per rule) or as a changelog of puts (upserts) and removals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.json_text import TEXT, parse_object, text_struct
from rowferry.functions.text import IDENTIFIER, split_names
from rowferry.operators.latest import latest
from rowferry.sources.schemas import RULE_FIELDS

DEFAULT_KEY_COLUMN = "id"
CHANGE_ORDER = ("arrived_at", "seq")

_CHANGE_FIELDS = {
    "op": TEXT,
    "before": text_struct(["source_table"]),
    "after": text_struct(RULE_FIELDS),
}

# Rule validation checks in priority order. Only the first failure is reported.
_RULE_ERROR_SQL = rf"""
    CASE WHEN sink_table IS NULL OR sink_table NOT RLIKE r'\A{IDENTIFIER}\z' THEN 'bad_sink'
         WHEN names IS NULL OR size(names) = 0 THEN 'no_columns'
         WHEN array_contains(names, '') THEN 'empty_name'
         WHEN size(array_distinct(names)) < size(names) THEN 'repeated_name'
         WHEN NOT array_contains(names, key_column) THEN 'key_not_listed' END
"""


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's column `names`, `key_column` and validation error (`flaw`, null for a valid rule)."""
    parsed_rules = rules.withColumns(
        {
            "names": split_names(F.col("sink_columns")),
            "key_column": F.coalesce("sink_pk", F.lit(DEFAULT_KEY_COLUMN)),
        }
    )
    return parsed_rules.withColumn("flaw", F.expr(_RULE_ERROR_SQL))


def usable(rules: DataFrame) -> DataFrame:
    return rules.filter("flaw IS NULL")


def snapshot_rules(route_rules: DataFrame) -> DataFrame:
    """Select and validate the rule with the highest `rule_no` per source table, keeping it even if invalid."""
    return validate_rules(
        latest(
            route_rules.filter("source_table IS NOT NULL"),
            ["source_table"],
            ["rule_no"],
        )
    )


def parse_rule_changes(changes: DataFrame) -> DataFrame:
    """Parse CDC records with an `op` and `before` and `after` images, keeping all rows.

    Op ``d`` removes the rule for the source table in `before`; any other op upserts the rule in
    `after`. `action` is ``removal`` or ``put`` accordingly, or null if the source table is missing.
    For a put, `former_source` is the rule's previous source table name.
    """
    source_table_sql = (
        "if(change.op = 'd', change.before.source_table, change.after.source_table)"
    )
    return changes.withColumn(
        "change", parse_object("body", _CHANGE_FIELDS)
    ).selectExpr(
        "* EXCEPT (change)",
        "change.op",
        f"CASE WHEN {source_table_sql} IS NOT NULL THEN if(change.op = 'd', 'removal', 'put') END AS action",
        f"{source_table_sql} AS source_table",
        "change.before.source_table AS former_source",
        *(f"change.after.{field}" for field in RULE_FIELDS if field != "source_table"),
    )


def _parse_rule_actions(changes: DataFrame) -> DataFrame:
    return parse_rule_changes(changes).filter("action IS NOT NULL").drop("body")


def build_rule_versions(changes: DataFrame) -> DataFrame:
    """Build and validate every rule version, active from `valid_from` (inclusive) to `valid_to` (exclusive)."""
    window_sql = f"OVER (PARTITION BY source_table ORDER BY {', '.join(CHANGE_ORDER)})"
    intervals = (
        _parse_rule_actions(changes)
        .distinct()
        .selectExpr(
            "*",
            f"lead(arrived_at) {window_sql} AS valid_to",
            f"lead(action) {window_sql} AS ended_by",
        )
    )
    return validate_rules(
        intervals.filter("action = 'put'").withColumnRenamed("arrived_at", "valid_from")
    )


def get_final_rules(changes: DataFrame, evict_renamed: bool = False) -> DataFrame:
    """Apply all changes and validate the remaining rule, if any, for each source table.

    A put that renames its source table leaves the old name's rule in place, unless `evict_renamed` is set.
    """
    actions = _parse_rule_actions(changes)
    if evict_renamed:
        renames = actions.filter("action = 'put' AND former_source != source_table")
        evictions = renames.withColumns(
            {"action": F.lit("removal"), "source_table": F.col("former_source")}
        )
        actions = actions.unionByName(evictions)
    return validate_rules(
        latest(actions, ["source_table"], CHANGE_ORDER).filter("action = 'put'")
    )
