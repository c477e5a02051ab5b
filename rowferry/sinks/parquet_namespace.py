"""SQL-queryable dimension tables stored as plain Parquet, hash-partitioned by key. No table format is required.

Upserts are copy-on-write: affected partitions are written to new directories, then their catalog locations are
updated. No files are overwritten, running queries are unaffected, and each partition is swapped atomically. The
commit log records partition locations so that a later run can repair a lost or partially updated catalog.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.files import Location
from rowferry.operators.catalog import TableDefinition
from rowferry.operators.cells import filled
from rowferry.sinks.commits import CommitLog, new_load_id
from rowferry.sinks.folders import (
    partition_dir_name,
    repartition_if_small,
    with_partition_column,
)
from rowferry.sinks.metastore import (
    Namespace,
    build_merge_assignments,
    cells_to_change_rows,
)
from rowferry.sinks.names import (
    BUCKET,
    ROW_KEY,
    column_identifiers,
    sql_name,
    sql_literal,
)
from rowferry.sizes import collect_bounded, estimate_input_bytes
from rowferry.sources.schemas import ROW_KEY_COLUMNS
from rowferry.workspace import run_concurrently, new_scratch_dir, scratch_scope

MAX_PARTITIONS = 1 << 16


def _bucket(key: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_partitions)).alias(BUCKET)


def _key_identifier(table: TableDefinition) -> str:
    return sql_name(column_identifiers(table.columns).get(table.key_column, ROW_KEY))


@dataclass(frozen=True)
class ParquetNamespace(Namespace):
    """A `Namespace` whose tables are stored under `location` and partitioned by the extra string column `BUCKET`.

    Each table starts with one partition. The partition count doubles whenever partitions exceed `partition_bytes`.
    """

    partition_bytes: int = 128 << 20
    # Per sink, the load ID of each partition that this instance has registered in the catalog.
    _shown: dict[str, list[str]] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def _labels(self, table: TableDefinition) -> list[str]:
        return list(dict.fromkeys([*super()._labels(table), _key_identifier(table)]))

    def _layout(self) -> str:
        return f"PARTITIONED BY ({BUCKET} STRING)"

    def _properties(self, table: TableDefinition) -> dict[str, str]:
        return super()._properties(table) | {"folder": self.location}

    def _folder(self, table: TableDefinition, load_id: str) -> str:
        return f"{self.location}/part={partition_dir_name(table.name)}/load={load_id}"

    def _partitions(self, spark: SparkSession) -> dict[str, list[str]]:
        head = CommitLog(spark, self.location).head()
        return head.notes["partitions"] if head else {}

    def has_had_upserts(self, spark: SparkSession) -> bool:
        return CommitLog(spark, self.location).head() is not None

    def create_missing(self, catalog: DataFrame) -> None:
        """Create missing tables for the sinks in `catalog` and register the partitions written by earlier runs."""
        super().create_missing(catalog)
        spark = catalog.sparkSession
        partitions = self._partitions(catalog.sparkSession)
        for target, table in self._tables(catalog).items() if partitions else ():
            self._show(spark, target, table, partitions.get(table.name, []))

    def _show(
        self,
        spark: SparkSession,
        target: str,
        table: TableDefinition,
        load_ids: list[str],
    ) -> None:
        registered = dict(enumerate(self._shown.get(table.name, [])))
        if (
            load_ids
            and not registered
            and spark.sql(f"SHOW TBLPROPERTIES {target} (folder)").first().value
            != self.location
        ):
            raise ValueError(
                f"the table {target} exists already, and isn't kept in {self.location}"
            )
        for bucket, load_id in enumerate(load_ids):
            if registered.get(bucket) != load_id:
                partition_spec = f"PARTITION ({BUCKET} = '{bucket}')"
                location = sql_literal(
                    f"{self._folder(table, load_id)}/{BUCKET}={bucket}"
                )
                if bucket not in registered:
                    spark.sql(
                        f"ALTER TABLE {target} ADD IF NOT EXISTS {partition_spec} LOCATION {location}"
                    )
                spark.sql(
                    f"ALTER TABLE {target} {partition_spec} SET LOCATION {location}"
                )
        self._shown[table.name] = load_ids

    def _read(
        self,
        spark: SparkSession,
        table: TableDefinition,
        load_ids: list[str],
        buckets: Iterable[int],
    ) -> DataFrame:
        partition_dirs = [
            (self._folder(table, load_ids[bucket]), f"{BUCKET}={bucket}")
            for bucket in buckets
            if load_ids
        ]
        paths = [
            f"{load_dir}/{name}"
            for load_dir, name in partition_dirs
            if Location(spark, load_dir).has(name)
        ]
        schema = ", ".join(f"{column} STRING" for column in self._labels(table))
        return spark.read.schema(schema).parquet(*paths)

    def _rewrite(
        self,
        table: TableDefinition,
        changes: DataFrame,
        load_ids: list[str],
        load_id: str,
    ) -> list[str]:
        """Rewrite the partitions affected by `changes` under `load_id` and return every partition's load ID."""
        spark, num_partitions = changes.sparkSession, len(load_ids) or 1
        affected_buckets: Sequence[int] = [0]
        if num_partitions > 1:
            affected_buckets = [
                row[0]
                for row in collect_bounded(
                    changes.select(_bucket("pk", num_partitions)).distinct(),
                    "partitions",
                )
            ]
        stored = self._read(spark, table, load_ids, affected_buckets)
        size_ratio = (estimate_input_bytes(stored) + estimate_input_bytes(changes)) // (
            len(affected_buckets) * self.partition_bytes
        )
        if size_ratio and num_partitions < MAX_PARTITIONS:
            stored = self._read(spark, table, load_ids, range(num_partitions))
            num_partitions = min(
                num_partitions << size_ratio.bit_length(), MAX_PARTITIONS
            )
            affected_buckets = range(num_partitions)

        key = _key_identifier(table)
        assignments = build_merge_assignments(table) | {
            key: f"coalesce(change.pk, stored.{key})"
        }
        joined = stored.alias("stored").join(
            changes.alias("change"), F.expr(f"stored.{key} = change.pk"), "full"
        )
        merged = joined.selectExpr(
            *(f"{value} AS {column}" for column, value in assignments.items())
        )
        repartitioned = merged.select("*", _bucket(key, num_partitions)).repartition(
            len(affected_buckets), BUCKET
        )
        repartitioned.write.partitionBy(BUCKET).parquet(self._folder(table, load_id))
        return list(
            (
                dict(enumerate(load_ids)) | dict.fromkeys(affected_buckets, load_id)
            ).values()
        )

    def upsert(self, cells: DataFrame, catalog: DataFrame) -> None:
        """Upsert `cells` (at most one per row and column), preserving other columns. The key column is set to `pk`."""
        spark = catalog.sparkSession
        load_id = new_load_id()
        log, partitions = CommitLog(spark, self.location), self._partitions(spark)
        with scratch_scope(spark):
            staging_dir = new_scratch_dir(spark)
            changes = cells_to_change_rows(cells)
            repartition_if_small(
                with_partition_column(changes, "sink_table"), ["part"]
            ).write.partitionBy("part").parquet(staging_dir)
            staged = {
                name.removeprefix("part=")
                for name in Location(spark, staging_dir).names("part=*")
            }
            tables = {
                target: t
                for target, t in self._tables(catalog).items()
                if partition_dir_name(t.name) in staged
            }

            def rewrite_table(table: TableDefinition) -> tuple[str, list[str]]:
                table_changes = spark.read.schema(changes.schema).parquet(
                    f"{staging_dir}/part={partition_dir_name(table.name)}"
                )
                return table.name, self._rewrite(
                    table, table_changes, partitions.get(table.name, []), load_id
                )

            partitions |= dict(
                run_concurrently(
                    spark, [partial(rewrite_table, table) for table in tables.values()]
                )
            )
        log.publish_after(log.head(), [load_id], notes={"partitions": partitions})
        for target, table in tables.items():
            self._show(spark, target, table, partitions[table.name])

    def cells(self, catalog: DataFrame) -> DataFrame:
        """Query the tables in `catalog` via SQL and return their non-null cells: `sink_table`, `pk`, `col`, `val`."""
        spark = catalog.sparkSession

        def read_row_images(target: str, table: TableDefinition) -> DataFrame:
            identifiers = column_identifiers(table.columns)
            map_args = ", ".join(
                f"{sql_literal(name)}, {sql_name(identifier)}"
                for name, identifier in identifiers.items()
            )
            return spark.sql(
                f"SELECT {sql_literal(table.name)}, {_key_identifier(table)}, map({map_args}) FROM {target}"
            )

        empty_df = spark.range(0).selectExpr(
            "'' AS sink_table", "'' AS pk", "map('', '') AS image"
        )
        row_images = reduce(
            DataFrame.union,
            (read_row_images(*item) for item in self._tables(catalog).items()),
            empty_df,
        )
        return filled(
            row_images.selectExpr(*ROW_KEY_COLUMNS, "explode(image) AS (col, val)")
        )
