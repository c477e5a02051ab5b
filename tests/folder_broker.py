"""A file-backed fake of Spark's Kafka connector, with the same columns and options."""

import json
import pickle
import uuid
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from rowferry.sources.kafka import Broker

_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def _make_data_source(folder: Path) -> type[DataSource]:
    """Build the data source from local classes, which Spark serializes to its Python workers instead of importing."""

    class Topic:
        def __init__(self, options):
            self.records = pickle.loads((folder / options["subscribe"]).read_bytes())

    class Reader(Topic, DataSourceReader):
        def read(self, partition):
            return iter(self.records)

    class StreamReader(Topic, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(self.records[start["next"] :]), {"next": len(self.records)}

        def readBetweenOffsets(self, start, end):
            return iter(self.records[start["next"] : end["next"]])

    class Writer(DataSourceWriter):
        def write(self, rows):
            (folder / f"{uuid.uuid4()}.sent").write_bytes(
                pickle.dumps([row.asDict(recursive=True) for row in rows])
            )
            return WriterCommitMessage()

    class FolderKafka(DataSource):
        def _noted_options(self, operation):
            (folder / f"{operation}.json").write_text(json.dumps(dict(self.options)))
            return self.options

        def schema(self):
            return _SCHEMA

        def reader(self, schema):
            return Reader(self._noted_options("read"))

        def simpleStreamReader(self, schema):
            return StreamReader(self._noted_options("stream"))

        def writer(self, schema, overwrite):
            self._noted_options("write")
            return Writer()

    return FolderKafka


class FolderBroker:
    def __init__(self, spark: SparkSession, folder: Path):
        self.folder = folder
        self.address = Broker(
            "broker:9092", {"security.protocol": "SSL"}, "FolderKafka"
        )
        folder.mkdir()
        spark.dataSource.register(_make_data_source(folder))

    def fill(self, topic: str, records: list[tuple]) -> None:
        """Overwrite `topic` with `records`, given as ``change_feed`` rows."""
        kafka_records = [
            (
                key and key.encode(),
                None if body is None else body.encode(),
                topic,
                shard,
                offset,
                arrived_at,
            )
            for shard, offset, arrived_at, key, body in records
        ]
        (self.folder / topic).write_bytes(pickle.dumps(kafka_records))

    def sent(self) -> list[dict]:
        return [
            message
            for file in self.folder.glob("*.sent")
            for message in pickle.loads(file.read_bytes())
        ]

    def last_options(self, operation: str) -> dict[str, str]:
        """Return the options of the last ``read``, ``stream`` or ``write``, with lowercase keys."""
        return json.loads((self.folder / f"{operation}.json").read_text())
