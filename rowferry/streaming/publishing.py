"""Streaming jobs that publish to topics.

Each topic is a directory to which every message is written exactly once. Given a `broker`, a job also sends
each committed batch to the Kafka topic of the same name.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.json_text import to_json_object
from rowferry.operators.cells import (
    STAMPED_SCHEMA,
    UpsertPolicy,
    drop_deleted_cells,
    to_row_images,
    stamp_writes,
    winning_cells,
)
from rowferry.operators.changelog import (
    TOPIC_KEY,
    to_dimension_messages,
    message_columns,
)
from rowferry.operators.envelopes import to_change_table, parse_headers
from rowferry.operators.latest import latest
from rowferry.operators.records import select_bodies
from rowferry.operators.routing import writes
from rowferry.operators.rules import snapshot_rules
from rowferry.sinks.kafka import send_messages
from rowferry.sinks.tables import AppendTable, MergeTable, RecordTable
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.kafka import Broker
from rowferry.sources.schemas import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    RECORD_SCHEMA,
    ROW_KEY_COLUMNS,
)
from rowferry.streaming.runner import StreamOptions, run_stream

# Default filter and projection for `change_select_stream`: the shop's orders.
ORDER_CHANGES_FILTER = "`table` = 'order_head' AND data['id'] != ''"
ORDER_COLUMNS = (
    "data['id'] AS order_id",
    "data['member_id'] AS member_id",
    "data['status'] AS status",
    "data['total'] AS amount",
)

# Reconstructs the before image of an update's payload.
_BEFORE_IMAGE_SQL = "map_concat(map_filter(data, (name, value) -> NOT map_contains_key(old, name)), old)"
# Explodes a change into the cells it writes. A cell with a null `col` is a row tombstone.
_CHANGED_CELLS_SQL = """
    inline(concat(
        if(`type` <=> 'delete', array((pk, NULL AS col, NULL AS val)),
           transform(map_entries(payload), entry -> (pk, entry.key AS col, entry.value AS val))),
        if(former_pk != pk, array((former_pk AS pk, NULL AS col, NULL AS val)), array())))
"""


class TopicRelay:
    """Publishes every body as a keyless UTF-8 message: envelopes to `clean_topic`, the rest to `dirty_topic`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        clean_topic: str,
        dirty_topic: str,
        broker: Broker | None,
    ):
        schema = f"{RECORD_SCHEMA}, topic STRING, msg_key BINARY, msg_value BINARY"
        self.topics = RecordTable(spark, f"{output}/topics", schema, folder_by="topic")
        self.clean_topic = clean_topic
        self.dirty_topic = dirty_topic
        self.broker = broker

    def apply(self, records: DataFrame, token: str) -> None:
        message_fields = {
            "topic": F.when(F.col("is_envelope"), self.clean_topic).otherwise(
                self.dirty_topic
            ),
            "msg_key": F.lit(None).cast("binary"),
            "msg_value": F.col("body").cast("binary"),
        }
        commit = self.topics.append(
            parse_headers(records).withColumns(message_fields), token
        )
        if self.broker:
            send_messages(
                self.topics.added_by(commit), self.broker, headers=POSITION_COLUMNS
            )


def topic_relay_once(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
    clean_topic: str = "clean_data",
    dirty_topic: str = "dirty_data",
    broker: Broker | None = None,
) -> DataFrame:
    """Relay each feed body once, unchanged: envelopes to `clean_topic`, everything else to `dirty_topic`.

    Returns the committed messages, each with the position of its source record.
    """
    output = options.output_folder(spark, output, "topic_relay_once")
    relay = TopicRelay(spark, output, clean_topic, dirty_topic, broker)
    run_stream(
        select_bodies(Inputs(spark, data).stream("change_feed")),
        relay.apply,
        options.under(output),
    )
    return relay.topics.read().drop("arrived_at")


class RowPublisher(ABC):
    """Stores keyed rows as cells and publishes one message per changed row in each batch.

    A message is either a tombstone or the full row image, even if the batch updated only some columns.
    `sequence` orders the messages for a key. Each batch reads only the stored rows for its own keys.
    """

    def __init__(self, spark: SparkSession, output: str, broker: Broker | None):
        schema = "topic STRING, msg_key STRING, msg_value STRING, sequence BIGINT"
        self.topics = AppendTable(
            spark, f"{output}/topics", schema, folder_by="topic", gather=True
        )
        self._rows = MergeTable(
            spark,
            f"{output}/rows",
            STAMPED_SCHEMA,
            winning_cells,
            lookup_key=ROW_KEY_COLUMNS,
        )
        self.broker = broker

    @abstractmethod
    def _cells(self, records: DataFrame) -> DataFrame:
        """Convert `records` to timestamped cells and tombstones."""

    @abstractmethod
    def _messages(self, latest_cells: DataFrame) -> DataFrame:
        """Build one message per row key in `latest_cells`."""

    def apply(self, records: DataFrame, token: str) -> None:
        merge_commit = self._rows.merge(self._cells(records), token)
        before, after = map(
            self._messages, self._rows.around(merge_commit, ROW_KEY_COLUMNS)
        )
        changed = after.join(
            before,
            [after[name].eqNullSafe(before[name]) for name in after.columns],
            "left_anti",
        )
        topic_commit = self.topics.append(
            changed.withColumn("sequence", F.lit(merge_commit.version).cast("bigint")),
            token,
        )
        if self.broker:
            send_messages(
                self.topics.added_by(topic_commit), self.broker, headers=["sequence"]
            )

    def last_messages(self) -> DataFrame:
        return latest(self.topics.read(), TOPIC_KEY, ["sequence"]).drop("sequence")


class DimensionPublisher(RowPublisher):
    """Publishes each dimension row routed by `rules` to the topic for its sink table."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: DataFrame,
        broker: Broker | None = None,
    ):
        super().__init__(spark, output, broker)
        self.rules = rules

    def _cells(self, records: DataFrame) -> DataFrame:
        return stamp_writes(
            writes(records, self.rules), UpsertPolicy(apply_deletes=True)
        )

    def _messages(self, latest_cells: DataFrame) -> DataFrame:
        return to_dimension_messages(latest_cells)


def changelog_publish_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
    broker: Broker | None = None,
) -> DataFrame:
    """Publish dimension changes as keyed changelogs: the full row as JSON, or a tombstone on delete.

    Returns the latest message for each key.
    """
    inputs = Inputs(spark, data)
    output = options.output_folder(spark, output, "changelog_publish_stream")
    publisher = DimensionPublisher(
        spark, output, snapshot_rules(inputs.read("route_rules")), broker
    )
    run_stream(
        select_bodies(inputs.stream("change_feed")),
        publisher.apply,
        options.under(output),
    )
    return publisher.last_messages()


class SelectionPublisher(RowPublisher):
    """Publishes source rows whose changes match `where` to `topic`, projected to `columns` and keyed by `keys`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: str,
        where: str,
        columns: Sequence[str],
        keys: Sequence[str],
        broker: Broker | None = None,
    ):
        super().__init__(spark, output, broker)
        self.topic = topic
        self.where = where
        self.columns = columns
        self.keys = keys

    def _cells(self, records: DataFrame) -> DataFrame:
        row = F.struct(*map(F.expr, self.columns))
        key = to_json_object(*(row[name].alias(name) for name in self.keys))
        keyed = (
            to_change_table(records)
            .filter(self.where)
            .withColumns({"pk": key, "payload": F.col("data")})
        )
        old_key = F.when(
            F.expr(f"`type` = 'update' AND data IS NOT NULL AND ({self.where})"), key
        )
        with_old_key = keyed.withColumn("data", F.expr(_BEFORE_IMAGE_SQL)).withColumn(
            "former_pk", old_key
        )
        cells = with_old_key.selectExpr(
            *ARRIVAL_ORDER, "arrived_at AS written_at", _CHANGED_CELLS_SQL
        )
        return cells.withColumn("sink_table", F.lit(self.topic))

    def _messages(self, latest_cells: DataFrame) -> DataFrame:
        row_images = to_row_images(drop_deleted_cells(latest_cells)).withColumnRenamed(
            "image", "data"
        )
        rows = row_images.selectExpr(
            "pk AS _key", "size(data) = 0 AS _deleted", *self.columns
        )
        _, value = message_columns(self.keys, rows.columns[2:], F.col("_deleted"))
        return rows.select(
            F.lit(self.topic).alias("topic"), F.col("_key").alias("msg_key"), value
        )


def change_select_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
    topic: str = "order_state",
    where: str = ORDER_CHANGES_FILTER,
    columns: Sequence[str] = ORDER_COLUMNS,
    keys: Sequence[str] = ("order_id",),
    broker: Broker | None = None,
) -> DataFrame:
    """Select changes with SQL and publish them as a keyed changelog, giving fact tables dedicated topics.

    `where` is a predicate on the ``topic_db`` view. `columns` are expressions over `data`, which holds
    the latest value of each field across all changes to the row, and `keys` lists the key columns.
    A delete emits a tombstone. An update that changes the key emits a tombstone for the old key and
    initializes the new key from its own payload. Returns the latest message for each key.
    """
    output = options.output_folder(spark, output, "change_select_stream")
    publisher = SelectionPublisher(spark, output, topic, where, columns, keys, broker)
    run_stream(
        select_bodies(Inputs(spark, data).stream("change_feed")),
        publisher.apply,
        options.under(output),
    )
    return publisher.last_messages()
