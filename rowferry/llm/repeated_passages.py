"""Remove long passages that already appear in an earlier document, using one FM-index per shard.

Sharding by document would require streaming every document through every shard, so the corpus is sharded by content.
A window's *anchor* is its minimizer, the minimum hash of its shorter word n-grams, so identical windows share an
anchor. Adjacent windows with the same anchor form a *segment*, and all segments with that anchor go to the same shard.

Only anchors found in multiple documents are processed, and duplicate segments are searched once. A hot anchor, with too
many distinct segments for one shard, is split into individual windows, which only need an exact duplicate check.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.documents import (
    KEY,
    select_keyed_texts,
    sanitize_text,
    join_document_results,
)
from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.fm_index import FmIndex
from rowferry.llm.kernels.words import Words
from rowferry.llm.storage import stored, storing_result
from rowferry.llm.tasks import Columns, map_groups, map_slices

WINDOW_WORDS = 50
SHARD_WORDS = 500_000

_SPAN_COLUMNS = (*KEY, "start", "length")
_SPANS_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start INT, length INT"
_SEGMENTS_SCHEMA = f"{_SPANS_SCHEMA}, anchor BIGINT, content BIGINT"
_PASSAGES_SCHEMA = f"{_SPANS_SCHEMA}, anchor BIGINT, shard BIGINT, has_earlier BOOLEAN, has_later BOOLEAN, words STRING"
_RESULT_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start INT, length INT>>, text STRING"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_into_segments(part: pa.RecordBatch, window: int) -> Columns:
    """Split texts into segments that cover every window exactly once, each with its `anchor` and `content` hash."""
    words = Words(part["text"])
    anchor_words = (window + 2) // 3
    starts, offsets = words.window_starts(window)
    ngram_hashes = words.span_hashes(
        np.arange(len(words.values) - anchor_words + 1), anchor_words
    )
    anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[starts]

    # Repetitive text can have the same anchor throughout, so also split long runs to bound the segment length.
    run_positions = ragged.concat_ranges(
        0, np.diff(ragged.run_offsets(anchors, offsets))
    )
    first_windows = np.flatnonzero(run_positions % window == 0)
    lengths = np.diff(first_windows, append=len(anchors)) + window - 1
    rows = np.searchsorted(offsets, first_windows, "right") - 1
    return {name: part[name].take(rows) for name in KEY} | {
        "start": starts[first_windows] - words.offsets[rows],
        "length": lengths,
        "anchor": anchors[first_windows],
        "content": words.span_hashes(starts[first_windows], lengths),
    }


def _split_into_windows(part: pa.RecordBatch, window: int) -> Columns:
    """Split each segment into single-window segments."""
    words = Words(part["words"])
    starts, offsets = words.window_starts(window)
    rows = ragged.lengths_to_row_ids(np.diff(offsets))
    return {name: part[name].take(rows) for name in (*KEY, "anchor")} | {
        "start": part["start"].to_numpy()[rows] + starts - words.offsets[rows],
        "length": np.full(len(rows), window),
        "content": words.span_hashes(starts, window),
    }


def _extract_segment_words(part: pa.RecordBatch) -> Columns:
    """Explode the `stretches` column into one row per segment, with its `words` extracted from the text."""
    words = Words(part["text"])
    segments, offsets = ragged.from_lists(part["stretches"])
    fields = dict(zip(segments.type.names, segments.flatten()))
    rows = ragged.lengths_to_row_ids(np.diff(offsets))
    lengths = fields["length"].to_numpy()
    positions = ragged.concat_ranges(
        words.offsets[rows] + fields["start"].to_numpy(), lengths
    )
    segment_texts = words.joined(positions, ragged.lengths_to_offsets(lengths))
    return (
        {name: part[name].take(rows) for name in KEY}
        | fields
        | {"words": segment_texts}
    )


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Find the maximal spans of at least `window` words in a shard's segments that occur in an earlier document."""
    words = Words(shard["words"])
    vocabulary, symbols = words.encoded()
    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )

    def select_segments(flag_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.flatnonzero(shard[flag_col].to_numpy(zero_copy_only=False))
        counts = words.counts[rows]
        return (
            rows,
            symbols[ragged.concat_ranges(words.offsets[rows], counts)],
            ragged.lengths_to_offsets(counts),
        )

    rows, sequences, offsets = select_segments("has_later")
    index = FmIndex(sequences, offsets, doc_ranks[rows], len(vocabulary))
    rows, sequences, offsets = select_segments("has_earlier")
    lengths = index.matching_statistics(sequences, offsets, doc_ranks[rows])

    match_starts = np.flatnonzero(
        (lengths >= window) & (lengths >= np.append(0, lengths[:-1]))
    )
    segment_idx = np.searchsorted(offsets, match_starts, "right") - 1
    return {name: shard[name].take(rows[segment_idx]) for name in KEY} | {
        "start": shard["start"].to_numpy()[rows[segment_idx]]
        + match_starts
        - offsets[segment_idx],
        "length": lengths[match_starts],
    }


def _aggregate_id_ranges(segments: DataFrame, *keys: str) -> DataFrame:
    """Return the `earliest` and `latest` id and total word count (`volume`) for `keys` found in multiple documents."""
    agg_exprs = (
        F.min("doc_id").alias("earliest"),
        F.max("doc_id").alias("latest"),
        F.sum("length").alias("volume"),
    )
    return stored(segments.groupBy(*keys).agg(*agg_exprs).filter("earliest < latest"))


def _with_copy_flag(segments: DataFrame) -> DataFrame:
    """Add an `is_copy` column that is true if an earlier document contains an identical segment."""
    duplicates = _aggregate_id_ranges(segments, "anchor", "content").select(
        "anchor", "content", "earliest"
    )
    joined = segments.join(duplicates, ["anchor", "content"], "left")
    return joined.selectExpr(
        *_SPAN_COLUMNS, "anchor", "coalesce(doc_id > earliest, false) AS is_copy"
    )


@storing_result
def _find_shared_segments(docs: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs in multiple documents, with an `is_copy` flag."""
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    segments = stored(
        map_slices(
            texts, partial(_split_into_segments, window=window), _SEGMENTS_SCHEMA
        )
    )
    return _with_copy_flag(
        stored(
            segments.join(
                _aggregate_id_ranges(segments, "anchor"), "anchor", "left_semi"
            )
        )
    )


@storing_result
def find_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return the key and `spans` (start, length) of each document that repeats an earlier one. Spans may overlap."""
    shared_segments = _find_shared_segments(docs, window)
    originals = shared_segments.filter("NOT is_copy")
    anchors = _aggregate_id_ranges(originals, "anchor")
    is_hot = F.col("volume") > shard_words // 2
    volume, has_hot_anchors = anchors.agg(
        F.zeroifnull(F.sum(F.when(~is_hot, F.col("volume")))), F.bool_or(is_hot)
    ).first()
    n_shards = max(
        volume // shard_words + 1, docs.sparkSession.sparkContext.defaultParallelism
    )

    flag_cols = F.expr("doc_id > earliest AS has_earlier"), F.expr(
        "doc_id < latest AS has_later"
    )
    shard = F.when(~is_hot, F.pmod(F.xxhash64("anchor"), F.lit(n_shards))).alias(
        "shard"
    )
    segment = F.struct(
        "start",
        "length",
        F.when(is_hot, F.col("anchor")).alias("anchor"),
        shard,
        *flag_cols,
    )
    segments_by_doc = (
        originals.join(anchors, "anchor")
        .groupBy(*KEY)
        .agg(F.collect_set(segment).alias("stretches"))
    )
    texts = join_document_results(
        docs,
        stored(segments_by_doc.withColumn("stretches", F.sort_array("stretches"))),
        "inner",
    )
    texts = texts.select(
        *KEY, "stretches", sanitize_text("document.text").alias("text")
    )
    passages = stored(map_slices(texts, _extract_segment_words, _PASSAGES_SCHEMA))

    spans = map_groups(
        passages.filter("shard IS NOT NULL"),
        "shard",
        partial(_search_shard, window=window),
        _SPANS_SCHEMA,
    )
    spans = spans.unionByName(shared_segments.filter("is_copy").select(*_SPAN_COLUMNS))
    if has_hot_anchors:
        windows = stored(
            map_slices(
                passages.filter("shard IS NULL"),
                partial(_split_into_windows, window=window),
                _SEGMENTS_SCHEMA,
            )
        )
        spans = spans.unionByName(
            _with_copy_flag(windows).filter("is_copy").select(*_SPAN_COLUMNS)
        )
    return spans.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("spans")
    )


def _remove_spans(part: pa.RecordBatch) -> Columns:
    words = Words(part["text"])
    spans, offsets = ragged.from_lists(part["spans"])
    starts, lengths = (field.to_numpy() for field in spans.flatten())
    starts = starts + np.repeat(words.offsets[:-1], np.diff(offsets))
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=len(words.values) + 1)
        for endpoints in (starts, starts + lengths)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = ragged.row_sums(is_removed, words.offsets)

    bounds, row_offsets = ragged.find_runs(is_removed, words.offsets)
    is_removed_run = is_removed[bounds[:-1]]
    removed_starts = (
        bounds[:-1] - np.repeat(words.offsets[:-1], np.diff(row_offsets))
    )[is_removed_run]
    removed_spans = pa.StructArray.from_arrays(
        [removed_starts, np.diff(bounds)[is_removed_run]], ["start", "length"]
    )
    return {
        "doc_id": part["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": ragged.to_lists(
            removed_spans,
            ragged.lengths_to_offsets(ragged.row_sums(is_removed_run, row_offsets)),
        ),
        "text": words.joined(
            np.flatnonzero(~is_removed),
            ragged.lengths_to_offsets(words.counts - n_removed),
        ),
    }


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input. Repeats within a document or between rows with the same id are
    ignored, and documents with a null id never match. `shard_words` is the mean index size and does not affect results.

    Returns one row per document with `doc_id`, `n_words`, `n_removed`, the sorted, disjoint `removed` spans
    (start, length) measured in words, and the `text` of the remaining words, joined by single spaces.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    with_spans = join_document_results(docs, find_repeats(docs, window, shard_words))
    return map_slices(
        with_spans.select(
            "doc_id", sanitize_text("document.text").alias("text"), "spans"
        ),
        _remove_spans,
        _RESULT_SCHEMA,
    )
