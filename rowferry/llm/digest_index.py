"""Exact deduplication against a persistent index of digests. No Python runs on the executors."""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.files import Location, hadoop_path
from rowferry.llm.documents import select_keyed_texts
from rowferry.llm.storage import stored
from rowferry.sizes import get_shuffle_partitions

_LAYOUT_FILE = "_layout.json"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text` with ASCII whitespace removed."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256))


class DigestIndex:
    """Maps the `digest` of every distinct text seen so far to the `keep_id` of its canonical document.

    The index is a Parquet table in `folder`, bucketed and sorted by digest. Batches use a bucketed join, so the index
    is never shuffled, however large it grows. The number of `buckets` defaults to the shuffle partition count. It is
    fixed when the index is created and saved in the folder for later sessions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        location = Location(spark, folder)
        if not location.has(_LAYOUT_FILE):
            location.publish_text(
                _LAYOUT_FILE,
                json.dumps({"buckets": buckets or get_shuffle_partitions(spark)}),
            )
        self.buckets = int(json.loads(location.read_text(_LAYOUT_FILE))["buckets"])
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index in {folder} has {self.buckets} buckets, not {buckets}"
            )

        file_system, path = hadoop_path(spark, folder)
        qualified_path = file_system.makeQualified(path).toString()
        self._spark = spark
        self._table = f"digest_index_{hashlib.sha256(qualified_path.encode()).hexdigest()[:16]}_{self.buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{address}}",
            address=qualified_path,
        )

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose `digest` is not in the index, using a sort-merge anti-join."""
        return self._merge(df, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the new digests in `docs` to the index and flag the rows to keep.

        Texts are duplicates if they differ only in ASCII whitespace; null is treated as empty. For each new digest,
        exactly one row is kept: the one with the most code points, with ties broken by smallest id (nulls last).
        A digest that is already indexed keeps its canonical document. This makes the operation idempotent: retrying
        a batch after a failure leaves the index unchanged and returns the same result.

        Returns per row: `doc_id`, the canonical document's `keep_id`, `group_size` (the number of rows in this batch
        with the same digest), a `kept` flag, and `digest`.
        """
        batch = stored(
            select_keyed_texts(docs).select(
                "doc_id",
                text_digest(F.col("text")).alias("digest"),
                F.length("text").alias("n_chars"),
                F.monotonically_increasing_id().alias("row_id"),
            )
        )
        sort_key = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row_id")
        groups = batch.groupBy("digest").agg(
            F.count("*").alias("group_size"), F.min(sort_key).alias("best")
        )
        groups = stored(
            groups.select("digest", "group_size", "best.doc_id", "best.row_id")
        )
        self.unseen(groups.select("digest", "doc_id")).write.insertInto(self._table)

        # Groups are unique by digest but batch rows are not, so join the batch last, where skew can be split.
        kept_row_expr = "IF(doc_id <=> keep_id, row_id, NULL) AS kept_row"
        resolved = stored(
            self._merge(groups, "inner").selectExpr(
                "digest", "keep_id", "group_size", kept_row_expr
            )
        )
        return batch.join(resolved, "digest").selectExpr(
            "doc_id", "keep_id", "group_size", "row_id <=> kept_row AS kept", "digest"
        )
