"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles, using parity sketches.

1. *Screen.* Similar sets share many sketch cells (`kernels.sketches`). Counting the cells that each set shares with
   any other set prunes most of the corpus. Identical sets are deduplicated into one *node*.
2. *Join.* Prefix filtering buckets each node by enough of its rarest cells to share a bucket with every similar node.
3. *Verify.* Bucket members are compared with the most representative one, which merges a cluster of any size in linear
   time. Members that are still in different components are then compared, so no edge between components is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.components import connected_components
from rowferry.llm.documents import (
    KEY,
    select_keyed_texts,
    sanitize_text,
    join_document_results,
)
from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.sketches import (
    SKETCH_LONGS,
    Similarity,
    bit_sketches,
    shingle_sets,
    signatures,
)
from rowferry.llm.kernels.words import mix_hash
from rowferry.llm.storage import stored, storing_result
from rowferry.llm.tasks import Columns, map_groups, map_partitions, map_slices

# More spare cells help a sketch distinguish shared passages from near duplicates, but increase shuffle size.
_SCREEN_SPARE, _JOIN_SPARE = 1.5, 2.5
# Each bin is screened as one batch. This much text produces about half a million signatures.
_TEXT_BYTES_PER_BIN = 8 << 20
# Approximate maximum number of bucket members on each side of a task's pairwise comparison.
TILE_SIDE = 1000

# Together, these columns form a 128-bit hash of a shingle set.
_SET_KEY = ("set_hash", "set_check")
_SKETCH_SCHEMA = """
    doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, set_hash BIGINT, set_check BIGINT,
    entry BIGINT, needed BIGINT,
    bin INT, signatures BINARY, entries BINARY
"""


def _partition_by_hash(hashes: np.ndarray, bins: int, **arrays: np.ndarray) -> Columns:
    """Partition `arrays` into one row per bin by the upper 32 bits of `hashes`, which must be sorted ascending."""
    bin_ids = (hashes >> 32) * bins >> 32
    bounds = ragged.run_offsets(bin_ids)
    return {"bin": bin_ids[bounds[:-1]]} | {
        name: ragged.to_binaries(array, bounds) for name, array in arrays.items()
    }


def _sketch_texts(
    parts: Iterator[pa.RecordBatch], similarity: Similarity, bins: int
) -> Iterator[Columns]:
    """Yield three kinds of rows: documents, the entries of their distinct sets, and packed signatures for each bin.

    A signature shared by several sets in a batch is counted for them locally and emitted once, with no owning entry.
    This limits skew: a bin receives at most one copy per batch of even the most frequent signature.
    """
    for batch in parts:
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        set_keys = dict(
            zip(
                _SET_KEY,
                (
                    ragged.row_sums(shingles, offsets),
                    ragged.row_sums(mix_hash(shingles), offsets),
                ),
            )
        )
        yield {name: batch[name] for name in KEY} | set_keys | {"n_shingles": sizes}

        distinct_rows = np.unique(
            np.column_stack(list(set_keys.values())), axis=0, return_index=True
        )[1]
        set_shingles = shingles[
            ragged.concat_ranges(offsets[distinct_rows], sizes[distinct_rows])
        ]
        cells = signatures(
            set_shingles,
            ragged.lengths_to_offsets(sizes[distinct_rows]),
            similarity.percent,
            _SCREEN_SPARE,
        )
        rows = distinct_rows[cells.rows]
        entries = set_keys["set_hash"][rows] + mix_hash(cells.bands)

        order = np.argsort(cells.values)
        bounds = ragged.run_offsets(cells.values[order])
        counts = np.diff(bounds)
        owners = ragged.lengths_to_row_ids(np.diff(cells.offsets))[order]
        required_matches = cells.needed - np.bincount(
            owners[np.repeat(counts > 1, counts)], minlength=len(rows)
        )
        yield {name: hashes[rows] for name, hashes in set_keys.items()} | {
            "entry": entries,
            "needed": required_matches,
        }

        # The lower 32 bits of a signature are enough within a bin: a collision only lets extra candidates through.
        values = cells.values[order[bounds[:-1]]]
        source_entries = np.where(counts > 1, 0, entries[owners[bounds[:-1]]])
        yield _partition_by_hash(
            values, bins, signatures=values.astype(np.uint32), entries=source_entries
        )


def _emit_shared_signatures(bundles: pa.RecordBatch, bins: int) -> Columns:
    """Emit each entry once per signature in this bin that it shares with another entry, partitioned by entry."""
    values = ragged.from_binaries(bundles["signatures"], np.uint32)[0]
    order = np.argsort(values)
    entries = ragged.from_binaries(bundles["entries"], np.uint64)[0][order]
    bounds = ragged.run_offsets(values[order])
    is_shared = ragged.reduce_rows(np.minimum, entries, bounds) < ragged.reduce_rows(
        np.maximum, entries, bounds
    )
    run_ids = ragged.lengths_to_row_ids(np.diff(bounds))
    matches = np.flatnonzero(is_shared[run_ids] & (entries != 0))
    matches = matches[np.argsort(entries[matches], kind="stable")]
    # Deduplicate, because a set that appears in several batches emits its signatures from each of them.
    matches = matches[
        ragged.run_offsets(run_ids[matches], ragged.run_offsets(entries[matches]))[:-1]
    ]
    return _partition_by_hash(entries[matches], bins, entries=entries[matches])


def _count_shared_signatures(bundles: pa.RecordBatch) -> Columns:
    entries, counts = np.unique(
        ragged.from_binaries(bundles["entries"], np.uint64)[0], return_counts=True
    )
    return {"entry": entries, "shared": counts}


@storing_result
def _screen_candidates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's key, `n_shingles`, set hash, and whether its set could match another (`may_link`)."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bins = max(
        text_bytes // _TEXT_BYTES_PER_BIN + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sketch_fn = partial(_sketch_texts, similarity=similarity, bins=bins)
    sketched = stored(
        map_partitions(select_keyed_texts(docs), sketch_fn, _SKETCH_SCHEMA)
    )

    bundles = sketched.filter("bin IS NOT NULL").select("bin", "signatures", "entries")
    matches = map_groups(
        bundles,
        "bin",
        partial(_emit_shared_signatures, bins=bins),
        "bin INT, entries BINARY",
    )
    match_counts = map_groups(
        matches, "bin", _count_shared_signatures, "entry BIGINT, shared BIGINT"
    )
    entries = (
        sketched.filter("entry IS NOT NULL")
        .groupBy("entry", *_SET_KEY)
        .agg(F.min("needed").alias("needed"))
    )
    candidate_entries = entries.join(match_counts, "entry", "left").filter(
        "zeroifnull(shared) >= needed"
    )
    candidate_sets = stored(
        candidate_entries.selectExpr(*_SET_KEY, "true AS may_link").distinct()
    )
    documents = sketched.filter("n_shingles IS NOT NULL").select(
        *KEY, "n_shingles", *_SET_KEY
    )
    return documents.join(candidate_sets, list(_SET_KEY), "left")


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute the set `size`, one-bit `sketch` and `shingles` of each `node` from its `first` document."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "node": batch["node"],
            "size": np.diff(offsets),
            "sketch": ragged.to_lists(
                bit_sketches(shingles, offsets), np.arange(len(offsets)) * SKETCH_LONGS
            ),
            "shingles": ragged.to_binaries(shingles, offsets),
        }

    node_docs = join_document_results(
        docs, nodes.select("first.doc_id", "first.text_hash", "node"), "inner"
    )
    texts = node_docs.select(
        "node", sanitize_text("document.text").alias("text")
    ).distinct()
    return map_slices(
        texts,
        shingle_batch,
        "node BIGINT, size BIGINT, sketch ARRAY<BIGINT>, shingles BINARY",
    )


@storing_result
def _assign_prefix_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each `node` to one `bucket` per prefix signature, with the bucket's most representative node as `hub`.

    Similar sets share at least `needed` signatures. With signatures ordered by frequency, their first shared one cannot
    be among the last ``needed - 1`` of either set. This keeps signatures of common passages out of nearly all prefixes.
    """

    def explode_signatures(batch: pa.RecordBatch) -> Columns:
        cells = signatures(
            *ragged.from_binaries(batch["shingles"], np.uint64), percent, _JOIN_SPARE
        )
        entry_idx = ragged.lengths_to_row_ids(np.diff(cells.offsets))
        nodes = batch["node"].take(cells.rows[entry_idx])
        return {
            "node": nodes,
            "band": cells.bands[entry_idx],
            "needed": cells.needed[entry_idx],
            "bucket": cells.values,
        }

    cells = map_slices(
        sets.select("node", "shingles"),
        explode_signatures,
        "node BIGINT, band INT, needed INT, bucket BIGINT",
    )
    frequencies = stored(cells.groupBy("bucket").count().filter("count > 1"))
    entry_window = Window.partitionBy("node", "band")
    ranked = cells.join(frequencies, "bucket").withColumns(
        {
            "from_last": F.row_number().over(
                entry_window.orderBy(F.desc("count"), "bucket")
            ),
            "typicality": F.count("*").over(entry_window) / F.col("needed")
            + F.hash("node") * 1e-15,
        }
    )
    members = stored(
        ranked.filter("from_last >= needed").select("bucket", "node", "typicality")
    )
    hubs = members.groupBy("bucket").agg(
        F.max_by("node", "typicality").alias("hub"), F.count("*").alias("members")
    )
    return members.join(stored(hubs.filter("members > 1")), "bucket").select(
        "bucket", "node", "hub"
    )


def _is_candidate_pair(a: Column, b: Column, percent: int) -> Column:
    """Check whether two (`size`, `sketch`) structs pass the size and Hamming distance filters for the threshold."""
    distance = reduce(
        add,
        (F.bit_count(a.sketch[i].bitwiseXOR(b.sketch[i])) for i in range(SKETCH_LONGS)),
    )
    return F.greatest(distance, F.abs(a.size - b.size)) * (100 + percent) <= (
        a.size + b.size
    ) * (100 - percent)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter distinct node `pairs` (`a`, `b`) to those that meet the threshold, and add their `jaccard` index."""

    def filter_by_jaccard(batch: pa.RecordBatch) -> Columns:
        left_shingles, left_offsets = ragged.from_binaries(batch["left"], np.uint64)
        right_shingles, right_offsets = ragged.from_binaries(batch["right"], np.uint64)
        set_pairs = zip(
            np.split(left_shingles, left_offsets[1:-1]),
            np.split(right_shingles, right_offsets[1:-1]),
        )
        overlaps = np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in set_pairs
            ]
        )
        union_sizes = np.diff(left_offsets) + np.diff(right_offsets) - overlaps
        matches = np.flatnonzero(100 * overlaps >= percent * union_sizes)
        return {
            "a": batch["a"].take(matches),
            "b": batch["b"].take(matches),
            "jaccard": overlaps[matches] / union_sizes[matches],
        }

    set_structs = sets.select("node", F.struct("size", "sketch", "shingles"))
    joined = pairs.join(set_structs.toDF("a", "left"), "a").join(
        set_structs.toDF("b", "right"), "b"
    )
    candidates = joined.filter(
        _is_candidate_pair(F.col("left"), F.col("right"), percent)
    )
    candidates = candidates.selectExpr(
        "a", "b", "left.shingles AS left", "right.shingles AS right"
    )
    return map_slices(
        candidates, filter_by_jaccard, "a BIGINT, b BIGINT, jaccard DOUBLE"
    )


def _with_root(rows: DataFrame, node: str, roots: DataFrame, name: str) -> DataFrame:
    """Look up the root of column `node` in `roots` and add it as column `name`, defaulting to the node itself."""
    joined = rows.join(roots.toDF(node, "_root"), node, "left")
    return joined.withColumn(name, F.coalesce("_root", node)).drop("_root")


@storing_result
def _find_cross_component_pairs(
    members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return candidate node pairs (`a`, `b`) that share a bucket but have different roots.

    A bucket's largest component is not compared with itself: only nodes outside it are compared with all members. The
    comparison matrix is split into tiles, and the sketch filter is evaluated within the join.
    """
    with_roots = stored(
        _with_root(members.select("bucket", "node"), "node", roots, "root")
    )
    component_sizes = with_roots.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max_by("root", "count").alias("main"),
        F.ceil(F.sum("count") / TILE_SIDE).alias("rows"),
        F.ceil((F.sum("count") - F.max("count")) / TILE_SIDE).alias("columns"),
    )
    candidates = with_roots.join(stored(bucket_stats.filter("columns > 0")), "bucket")
    candidates = stored(candidates.join(sets.drop("shingles"), "node"))

    def assign_tiles(
        rows: DataFrame, name: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        member = F.struct(
            "node", "root", "size", "sketch", F.expr("root = main AS is_main")
        ).alias(name)
        salt = F.pmod(F.xxhash64("node"), F.col(hashed_axis))
        all_salts = F.explode(F.sequence(F.lit(0), F.col(replicated_axis) - 1))
        return rows.select(
            "bucket", member, salt.alias(hashed_axis), all_salts.alias(replicated_axis)
        )

    non_main_nodes = assign_tiles(
        candidates.filter("root != main"), "b", "columns", "rows"
    )
    pairs = assign_tiles(candidates, "a", "rows", "columns").join(
        non_main_nodes.hint("merge"), ["bucket", "rows", "columns"]
    )
    pairs = pairs.filter("a.is_main OR a.root < b.root").filter(
        _is_candidate_pair(F.col("a"), F.col("b"), percent)
    )
    return pairs.selectExpr(
        "least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b"
    ).distinct()


@storing_result
def _assign_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each node's set hash and the `root` of its connected component."""
    sets = stored(_load_shingle_sets(docs, nodes, similarity))
    percent = similarity.percent
    members = _assign_prefix_buckets(sets, percent).filter("node != hub")
    hub_pairs = members.selectExpr("node AS a", "hub AS b").distinct()
    roots = connected_components(_verified(hub_pairs, sets, percent))
    components = _with_root(nodes, "node", roots, "root")

    cross_pairs = _find_cross_component_pairs(members, roots, sets, percent)
    if not cross_pairs.isEmpty():
        cross_edges = _with_root(
            _with_root(_verified(cross_pairs, sets, percent), "a", roots, "a"),
            "b",
            roots,
            "b",
        )
        components = _with_root(
            components, "root", connected_components(cross_edges), "root"
        )
    return components.select(*_SET_KEY, "root")


def _doc_id_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("lacks_id"), *KEY)


def _deduplicate_sets(screened: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set with its hash, `may_link` flag, `first` document and `node` id."""
    distinct_sets = (
        screened.filter("n_shingles > 0")
        .groupBy(*_SET_KEY, "may_link")
        .agg(F.min(_doc_id_sort_key()).alias("first"))
    )
    return stored(distinct_sets.withColumn("node", F.monotonically_increasing_id()))


@storing_result
def _assign_canonical_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's key, `n_shingles`, and the key of its group's canonical document as `first`."""
    documents = _screen_candidates(docs, similarity)
    distinct_sets = _deduplicate_sets(documents)
    with_roots = distinct_sets.join(
        _assign_components(docs, distinct_sets.filter("may_link"), similarity),
        list(_SET_KEY),
        "left",
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    canonical_by_root = stored(
        with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    canonical_by_set = (
        with_roots.drop("first")
        .join(canonical_by_root, "root")
        .select(*_SET_KEY, "first")
    )
    return documents.join(canonical_by_set, list(_SET_KEY), "left").select(
        *KEY, "n_shingles", F.coalesce("first", _doc_id_sort_key()).alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Shingles are compared by 64-bit hash after ASCII lowercasing. A text shorter than one shingle is treated as a single
    shingle. A text without words has no shingles and matches nothing. The threshold is inclusive. Rows with the same id
    are linked only by text similarity, and `component_id` is null only if every id in the group is null.
    """
    return _assign_canonical_documents(docs, similarity).selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id"
    )


@storing_result
def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return the edges behind `near_duplicate_groups` as ordered (`first_id`, `second_id`) pairs with their `jaccard`.

    Documents with identical sets are represented by the first one, and the others are paired only with it. All edges
    between distinct sets are returned, so unlike the groups, the output grows quadratically with cluster size.
    """
    documents = _screen_candidates(docs, similarity)
    percent = similarity.percent
    distinct_sets = _deduplicate_sets(documents)
    duplicates = documents.join(distinct_sets, list(_SET_KEY)).filter(
        _doc_id_sort_key() != F.col("first")
    )

    nodes = distinct_sets.filter("may_link").select("node", "first")
    sets = stored(_load_shingle_sets(docs, nodes, similarity))
    empty_roots = nodes.select("node", "node").limit(0)
    edges = _verified(
        _find_cross_component_pairs(
            _assign_prefix_buckets(sets, percent), empty_roots, sets, percent
        ),
        sets,
        percent,
    )
    doc_pairs = edges.join(nodes.toDF("a", "one"), "a").join(
        nodes.toDF("b", "other"), "b"
    )
    id_exprs = (
        "least(one, other).doc_id AS first_id",
        "greatest(one, other).doc_id AS second_id",
    )
    return doc_pairs.selectExpr(*id_exprs, "jaccard").union(
        duplicates.selectExpr("first.doc_id", "doc_id", "1D")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, deduplicated by id and text."""
    canonical_docs = _assign_canonical_documents(docs, similarity).filter(
        "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    )
    key_counts = stored(canonical_docs.groupBy(*KEY).count())
    unique_docs = join_document_results(
        docs, key_counts.filter("count = 1"), "left_semi"
    ).select("document.*")
    if key_counts.filter("count > 1").isEmpty():
        return unique_docs
    deduplicated = join_document_results(
        docs, key_counts.filter("count > 1"), "left_semi"
    ).dropDuplicates(list(KEY))
    return unique_docs.union(deduplicated.select("document.*"))
