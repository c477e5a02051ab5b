"""Suggest rules for source tables that behave like the dimensions already configured."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.functions.text import loose_name
from rowferry.operators.envelopes import parse_bodies
from rowferry.operators.joins import lookup
from rowferry.operators.records import drop_redeliveries
from rowferry.operators.rules import snapshot_rules, usable
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import POSITION_COLUMNS
from rowferry.workspace import materialize

# A table's features are its insert and update shares of all its inserts, updates and deletes.
CHANGE_TYPES = ("insert", "update", "delete")
FEATURE_CHANGE_TYPES = CHANGE_TYPES[:2]
# The 99th percentile of the chi-squared distribution with one degree of freedom per feature.
MAX_DISTANCE = 9.21
# Lower bound on each feature's standard deviation, even if the configured dimensions are nearly identical.
MIN_STDDEV = 0.05
# Minimum fill rate and maximum change rate of a candidate key, as fractions of all payloads.
KEY_MIN_FILLED, KEY_MAX_CHANGED = 0.9, 0.05
# Columns in a smaller fraction of payloads may be typos or new, so they are reported separately.
MIN_COLUMN_FREQUENCY = 0.05


def profile_columns(feed: DataFrame) -> DataFrame:
    """Count occurrences, non-empty values, changes and approximate distinct values per source table and column.

    Payload-level counts are attributed to each payload's first entry, so table totals need no second pass.
    """
    envelopes = parse_bodies(feed, with_old=True).filter("is_envelope")
    hashes_sql = "transform_values(data, (name, value) -> if(value != '', xxhash64(value), NULL)) AS digests"
    hashed = envelopes.selectExpr(
        *POSITION_COLUMNS,
        "source_table",
        "change_type",
        "map_keys(old) AS changed_names",
        hashes_sql,
    )
    entries = drop_redeliveries(hashed).selectExpr(
        "*", "posexplode_outer(digests) AS (place, col, digest)"
    )
    return entries.groupBy("source_table", "col").agg(
        F.expr("count(*) AS seen"),
        F.expr("count(digest) AS filled"),
        F.expr("count_if(array_contains(changed_names, col)) AS changed"),
        F.expr("approx_count_distinct(digest) AS distinct_values"),
        F.expr("avg(place) AS place"),
        F.expr("count_if(place = 0) AS payloads"),
        *(
            F.expr(
                f"count_if(nvl(place, 0) = 0 AND change_type = '{change_type}') AS {change_type}s"
            )
            for change_type in CHANGE_TYPES
        ),
    )


def profile_tables(column_profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each source table's change type distribution, inferred primary key, and frequent and rare columns.

    Candidate keys are columns that are almost always populated and rarely change. Names already used
    as a key in existing rules are preferred, followed by the highest cardinality.
    """
    known_keys = (
        usable(rules).selectExpr("key_column AS col", "true AS is_known_key").distinct()
    )
    enriched = lookup(
        column_profiles, known_keys, ["col"], ["source_table"]
    ).selectExpr("*", "sum(payloads) OVER (PARTITION BY source_table) AS total")
    is_frequent = f"seen >= {MIN_COLUMN_FREQUENCY} * total AND col != '' AND NOT contains(col, ',')"
    is_candidate_key = f"{is_frequent} AND filled >= {KEY_MIN_FILLED} * total AND changed <= {KEY_MAX_CHANGED} * total + 1"
    key_rank = "struct(is_known_key, distinct_values, -place, col)"
    frequent_columns = (
        f"array_sort(collect_list(if({is_frequent}, struct(place, col), NULL))).col"
    )
    table_profiles = enriched.groupBy("source_table").agg(
        F.expr("sum(inserts + updates + deletes) AS changes"),
        *(
            F.expr(
                f"try_divide(sum({change_type}s), sum(inserts + updates + deletes)) AS {change_type}_share"
            )
            for change_type in FEATURE_CHANGE_TYPES
        ),
        F.expr(f"max_by(col, {key_rank}) FILTER (WHERE {is_candidate_key}) AS sink_pk"),
        F.expr(f"array_join({frequent_columns}, ',') AS sink_columns"),
        F.expr(
            f"to_json(array_sort(collect_list(if({is_frequent}, NULL, col)))) AS rare_columns"
        ),
    )
    configured = usable(rules).selectExpr("source_table", "true AS is_configured")
    return lookup(table_profiles, configured, ["source_table"], ["source_table"])


def _squared_distance_from(dimensions: DataFrame) -> Column:
    """Return the squared feature distance from the mean of `dimensions`, scaled by variance and sampling error."""
    # Inverse-variance weights (baseline variance plus worst-case sampling variance) downweight small tables.
    weighted = dimensions.filter("changes > 0").selectExpr(
        "*", f"1 / ({MIN_STDDEV**2}D + 0.25D / changes) AS weight"
    )
    moment_exprs = (
        f"struct(sum(weight * {change_type}_share), sum(weight * pow({change_type}_share, 2)))"
        for change_type in FEATURE_CHANGE_TYPES
    )
    total_weight, *moments = weighted.selectExpr("sum(weight)", *moment_exprs).first()
    if total_weight is None:
        return F.lit(None).cast("double")
    distance = F.lit(0.0)
    for change_type, (sum_shares, sum_squares) in zip(FEATURE_CHANGE_TYPES, moments):
        mean = sum_shares / total_weight
        variance = sum_squares / total_weight - (sum_shares / total_weight) ** 2
        sampling_variance = F.try_divide(F.lit(mean * (1 - mean)), "changes")
        distance += (F.col(f"{change_type}_share") - mean) ** 2 / (
            max(variance, MIN_STDDEV**2) + sampling_variance
        )
    return distance


def suggest_rules(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign a `verdict` to each source table without a usable rule, and suggest rules for likely dimensions.

    Dimensions mostly receive updates, whereas facts mostly receive inserts. A one-class model is fitted
    to the configured tables, so no fact examples are needed. Every table with at least one change is
    classified, and smaller samples must deviate further to count as a fact. Columns excluded from a
    suggestion are returned in `rare_columns` as a JSON array.
    """
    table_profiles = materialize(profile_tables(profile_columns(feed), rules))
    distance = _squared_distance_from(table_profiles.filter("is_configured"))
    source_table = F.col("source_table")
    name_window = Window.partitionBy(loose_name(source_table)).orderBy(
        F.desc("is_configured"), F.desc("changes"), source_table
    )
    verdict = (
        F.when(F.row_number().over(name_window) > 1, "misspelt")
        .when(F.col("changes") == 0, "no_changes")
        .when(distance.isNull(), "no_examples")
        .when(distance > MAX_DISTANCE, "fact")
        .when(F.col("sink_pk").isNull(), "no_key")
        .otherwise("dimension")
    )
    classified = table_profiles.withColumn("verdict", verdict).filter(
        "is_configured IS NULL"
    )
    suggested_rule = {
        "sink_table": F.concat(
            F.lit("dim_"), F.regexp_replace(source_table, "[^A-Za-z0-9_]", "_")
        ),
        **{name: F.col(name) for name in ("sink_pk", "sink_columns", "rare_columns")},
    }
    return classified.select(
        source_table,
        "verdict",
        *(
            F.when(F.col("verdict") == "dimension", value).alias(name)
            for name, value in suggested_rule.items()
        ),
        "changes",
        *(
            F.round(f"{change_type}_share", 4).alias(f"{change_type}_share")
            for change_type in FEATURE_CHANGE_TYPES
        ),
        F.round(distance, 2).alias("distance"),
    )


def rule_suggest(spark: SparkSession, data: Locations) -> DataFrame:
    """Identify likely dimensions by comparison with the configured tables, and suggest their key and columns."""
    inputs = Inputs(spark, data)
    return suggest_rules(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )
