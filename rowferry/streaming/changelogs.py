"""Materialize keyed changelogs as tables, and incrementally update derived tables on every micro-batch."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import as_money
from rowferry.operators.changelog import (
    TOPIC_KEY,
    drop_tombstones,
    last_per_key,
    with_fields,
)
from rowferry.operators.latest import aggregate_by_key
from rowferry.sinks.tables import MergeTable, RecordTable
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, SCHEMAS
from rowferry.streaming.runner import StreamOptions, run_stream
from rowferry.workspace import new_workspace_dir, run_concurrently

ORDERS_TOPIC = "order_state"
PAYMENTS_TOPIC = "order_payment"


def _open_latest_records_table(
    spark: SparkSession, output: str, **layout
) -> MergeTable:
    return MergeTable(
        spark,
        f"{output}/last_records",
        SCHEMAS["keyed_changelog"],
        last_per_key,
        **layout,
    )


class ChangelogTable:
    """Materializes the latest value of each non-deleted key per topic. Records with a null key go to `quarantine`."""

    def __init__(self, spark: SparkSession, output: str):
        self._last = _open_latest_records_table(spark, output, folder_by="topic")
        self.quarantine = RecordTable(
            spark,
            f"{output}/quarantine",
            SCHEMAS["keyed_changelog"],
            position=["topic", *POSITION_COLUMNS],
        )

    def apply(self, batch_df: DataFrame, token: str) -> None:
        writes = [
            partial(self._last.merge, batch_df, token),
            partial(self.quarantine.append, batch_df.filter("msg_key IS NULL"), token),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    def read(self, topic: str | None = None) -> DataFrame:
        return drop_tombstones(self._last.read(only=topic)).select(
            *TOPIC_KEY, "msg_value", "arrived_at"
        )


def changelog_materialize_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Materialize keyed topics as tables, keeping the latest value per key and treating null values as tombstones.

    Returns each non-deleted key with its latest value and arrival time.
    """
    output = options.output_folder(spark, output, "changelog_materialize_stream")
    table = ChangelogTable(spark, output)
    run_stream(
        Inputs(spark, data).stream("keyed_changelog"),
        table.apply,
        options.under(output),
    )
    return table.read()


def _compute_order_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    """Return each non-deleted order's contribution to its status totals, or its retraction if `sign` is negative."""
    amount = as_money(F.col("fields.amount"))
    return (
        with_fields(drop_tombstones(orders_df), ["status", "amount"])
        .filter("fields IS NOT NULL")
        .select(
            "fields.status",
            F.lit(sign).alias("n_orders"),
            F.coalesce(amount * sign, F.lit(0)).alias("total_amount"),
            (amount.isNull().cast("int") * sign).alias("bad_amounts"),
        )
    )


def _sum_per_status(totals: DataFrame) -> DataFrame:
    return totals.groupBy("status").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum(F.col("total_amount").cast("decimal(38,2)")).alias("total_amount"),
        F.sum("bad_amounts").alias("bad_amounts"),
    )


class OrderTotals:
    """Maintains order counts and amounts per status. Each batch retracts its keys' old values and adds the new ones."""

    def __init__(self, spark: SparkSession, output: str):
        schema = "status STRING, n_orders BIGINT, total_amount DECIMAL(38,2), bad_amounts BIGINT"
        self._orders = _open_latest_records_table(spark, output, lookup_key=["msg_key"])
        self._totals = MergeTable(spark, f"{output}/totals", schema, _sum_per_status)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        before_df, after_df = self._orders.around(
            self._orders.merge(batch_df, token), ["msg_key"]
        )
        self._totals.merge(
            _compute_order_deltas(after_df, 1).unionByName(
                _compute_order_deltas(before_df, -1)
            ),
            token,
        )

    def read(self) -> DataFrame:
        return self._totals.read().filter("n_orders > 0")


def changelog_totals_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally maintain totals per order status as orders are updated and deleted.

    Returns, per status, the count of non-deleted orders, their exact total amount, and how many lack a valid amount.
    """
    output = options.output_folder(spark, output, "changelog_totals_stream")
    orders_df = (
        Inputs(spark, data)
        .stream("keyed_changelog")
        .filter(F.col("topic") == ORDERS_TOPIC)
    )
    totals = OrderTotals(spark, output)
    run_stream(orders_df, totals.apply, options.under(output))
    return totals.read()


def _join_side(topic: str, field_names: Sequence[str]) -> Column:
    """Build a struct that sorts by arrival order for records from `topic`; null for other topics."""
    is_alive = F.col("msg_value").isNotNull().alias("is_alive")
    fields = (F.col("fields")[name].alias(name) for name in field_names)
    return F.when(F.col("topic") == topic, F.struct(*ARRIVAL_ORDER, is_alive, *fields))


def _get_latest_per_side(rows: DataFrame) -> DataFrame:
    return aggregate_by_key(
        rows, ["msg_key"], F.max("placed").alias("placed"), F.max("paid").alias("paid")
    )


class OrderPaymentJoin:
    """Maintains a left join of non-deleted orders to their payments.

    Both topics use the same key, so the join is implemented as an aggregation: each stored row holds the latest
    record from each side. Merging a batch requires no lookup, regardless of which side arrives first.
    """

    def __init__(self, spark: SparkSession, output: str):
        base_ddl = "arrived_at TIMESTAMP, shard BIGINT, log_offset BIGINT, is_alive BOOLEAN, amount STRING"
        schema = f"msg_key STRING, placed STRUCT<{base_ddl}, status STRING>, paid STRUCT<{base_ddl}, method STRING>"
        self._joined = MergeTable(
            spark, f"{output}/joined", schema, _get_latest_per_side
        )

    def apply(self, batch_df: DataFrame, token: str) -> None:
        parsed_df = with_fields(
            batch_df.filter("msg_key IS NOT NULL"), ["amount", "status", "method"]
        )
        order_struct = _join_side(ORDERS_TOPIC, ["amount", "status"]).alias("placed")
        payment_struct = _join_side(PAYMENTS_TOPIC, ["amount", "method"]).alias("paid")
        self._joined.merge(
            parsed_df.select("msg_key", order_struct, payment_struct), token
        )

    def read(self) -> DataFrame:
        active_orders_df = self._joined.read().filter("placed.is_alive")
        return active_orders_df.selectExpr(
            "msg_key",
            "placed.status",
            "placed.amount",
            "paid.is_alive IS TRUE AS has_payment",
            "paid.method AS pay_method",
            "paid.amount AS pay_amount",
        )


def changelog_join_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally maintain the left join of orders to payments as either side is updated or deleted.

    Returns every non-deleted order, with nulls for a missing or deleted payment.
    """
    output = options.output_folder(spark, output, "changelog_join_stream")
    changes_df = (
        Inputs(spark, data)
        .stream("keyed_changelog")
        .filter(F.col("topic").isin(ORDERS_TOPIC, PAYMENTS_TOPIC))
    )
    join = OrderPaymentJoin(spark, output)
    run_stream(changes_df, join.apply, options.under(output))
    return join.read()
