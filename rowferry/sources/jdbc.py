"""Read the rule table from a configuration database as the initial snapshot for its changelog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import split_names
from rowferry.sources.schemas import RULE_FIELDS


def read_rule_table(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str]
) -> DataFrame:
    """Read the seven rule fields from `table`. `properties` holds the credentials and any other JDBC options."""
    return spark.read.jdbc(url, table, properties=dict(properties)).select(*RULE_FIELDS)


def snapshot_as_changes(rules_df: DataFrame) -> DataFrame:
    """Convert each rule to a ``rule_changes`` upsert whose timestamp and sequence number precede any real change.

    Table rows are unordered, but the first rule to reference a sink determines that sink's columns. Rules
    with the most sink columns are therefore ordered first, with a hash as the tiebreaker.
    """
    body = F.to_json(
        F.struct(F.lit("r").alias("op"), F.struct(*RULE_FIELDS).alias("after"))
    )
    column_count = F.coalesce(
        F.array_size(split_names(F.col("sink_columns"))), F.lit(0)
    ).cast("bigint")
    seq = (
        -1 - F.shiftleft(column_count, 48) - F.shiftrightunsigned(F.xxhash64(body), 16)
    )
    return rules_df.select(
        seq.alias("seq"),
        F.timestamp_seconds(F.lit(0)).alias("arrived_at"),
        body.alias("body"),
    )
