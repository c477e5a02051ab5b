"""Builders for small, hand-written test inputs."""

import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.sizes import SMALL_INPUT_SETTING
from rowferry.sources.inputs import Source, build_parquet_sources
from rowferry.sources.schemas import RULE_FIELDS, SCHEMAS

START = datetime(2024, 3, 9, tzinfo=UTC)
HOUR, DAY = 3600, 24 * 3600


def at(second: float) -> datetime:
    return START + timedelta(seconds=second)


def envelope(
    table: object, data: object, change_type: str | None = "update", **fields: object
) -> str:
    body = {
        "database": "shop",
        "table": table,
        "type": change_type,
        "data": data,
    } | fields
    return json.dumps(body, ensure_ascii=False, separators=(",", ":"))


def record(
    offset: int,
    body: str | None,
    second: float | None = None,
    shard: int = 0,
    key: str | None = None,
) -> tuple:
    """Build a ``change_feed`` row. By default, records arrive one second apart in offset order."""
    return shard, offset, at(offset if second is None else second), key, body


def keyed_record(
    topic: str,
    offset: int,
    key: str | None,
    value: str | None,
    second: float | None = None,
) -> tuple:
    return topic, *record(offset, value, second, key=key)


def rule(
    source: str | None,
    sink: str | None,
    columns: str | None,
    key: str | None = None,
    extend: str | None = None,
):
    fields = {
        "source_table": source,
        "sink_table": sink,
        "sink_columns": columns,
        "sink_pk": key,
        "sink_extend": extend,
    }
    return dict.fromkeys(RULE_FIELDS) | fields


def rule_rows(*rules: dict) -> list[tuple]:
    """Build ``route_rules`` rows, numbered from 1."""
    return [(rule_id, *fields.values()) for rule_id, fields in enumerate(rules, 1)]


def put(
    seq: int,
    second: float,
    after: dict | None,
    before: dict | None = None,
    op: str | None = "c",
) -> tuple:
    """Build a ``rule_changes`` row."""
    return seq, at(second), json.dumps({"op": op, "before": before, "after": after})


def removal(seq: int, second: float, source: str) -> tuple:
    return put(seq, second, None, {"source_table": source}, op="d")


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is either an input name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


class InputFolder:
    """A directory with one subdirectory per input. Streams read the files in the order they were added."""

    def __init__(self, path: Path):
        self.path, self._files = str(path), 0
        for input_name in SCHEMAS:
            (path / f"{input_name}.parquet").mkdir(parents=True)

    def add(self, input_name: str, rows: Iterable[tuple]) -> None:
        self._files += 1
        temp_file = Path(self.path, f"{input_name}.parquet", f".{self._files}")
        pq.write_table(arrow_table(input_name, rows), temp_file)
        os.utime(temp_file, (self._files, self._files))
        temp_file.rename(temp_file.with_name(f"{self._files}.parquet"))

    def file_by_file(self) -> dict[str, Source]:
        return build_parquet_sources(self.path, files_per_batch=1)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Treat every input as too large to broadcast or to process in a single task."""
    with setting(spark, SMALL_INPUT_SETTING, "-1"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        yield
