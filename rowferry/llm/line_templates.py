"""Remove boilerplate lines that recur across documents with only some fields changed.

Lines are parsed into templates as in a fixed-depth log parse tree (He et al., "Drain", 2017), where a line's token count
and leading tokens determine its leaf. Drain learns line by line, so its templates depend on input order, and a hot leaf
would be processed by a single task. This implementation uses support counts instead: a token is a variable if few lines
in its leaf have it at that position. These counts can be aggregated in parallel across any number of tasks.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.documents import (
    KEY,
    evaluate_once,
    select_keyed_texts,
    hint_shuffle_join,
    sanitize_text,
    join_document_results,
)
from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.words import SpanHasher, Words, mix_hash
from rowferry.llm.storage import stored, storing_result
from rowferry.llm.tasks import Columns, map_slices

# Tokens containing any of these bytes are treated as numbers, dates, addresses or paths and masked as variables up front.
_IS_VARIABLE_BYTE = np.isin(np.arange(256), list(b"0123456789@/"))
_WILDCARD = 1
_LINES_SCHEMA = "doc_id BIGINT, text_hash BIGINT, line INT, leaf BIGINT, shape BIGINT, tokens BINARY, likeness BIGINT"
# Texts are near-duplicates if their MinHash signatures differ in at most this many of the 16 hex digits.
_MAX_MINHASH_MISMATCHES = 5


@dataclass(frozen=True)
class TemplateOptions:
    """Options for template mining and boilerplate removal."""

    # Number of leading tokens that, together with the token count, determine a line's leaf.
    leading_tokens: int = 2
    # Minimum percentage of a line's tokens that template mining keeps constant.
    constant_percent: int = 70
    # A template is boilerplate if it occurs in at least this many distinct texts.
    min_texts: int = 5
    # Whether to keep a template's lines in the text with the smallest id, so that no template is lost from the corpus.
    # Near-duplicates of that text also keep them, so they stay intact and a later deduplication step can still match them.
    keep_first: bool = False

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.constant_percent <= 100
            or self.min_texts < 2
        ):
            raise ValueError(f"out of range: {self}")


def _compute_minhash_signatures(
    token_hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute a signature per text from 16 MinHashes of its token bigrams, packed as one hex digit each."""
    previous_hashes = np.insert(token_hashes, 0, 0)
    previous_hashes[offsets] = 0
    bigrams = mix_hash(previous_hashes[:-1]) + token_hashes
    signatures = np.zeros(len(offsets) - 1, np.uint64)
    for multiplier in mix_hash(np.arange(16)) | 1:
        signatures = (
            signatures << 4
            | mix_hash(ragged.reduce_rows(np.minimum, bigrams * multiplier, offsets))
            & 15
        )
    return signatures


def _are_dissimilar(signature: Column, other_signature: Column) -> Column:
    shifted_diffs = (
        F.shiftright(signature.bitwiseXOR(other_signature), bit) for bit in range(4)
    )
    mismatch_bits = reduce(lambda acc, diff: acc.bitwiseOR(diff), shifted_diffs)
    return (
        F.bit_count(mismatch_bits.bitwiseAND(0x1111111111111111))
        > _MAX_MINHASH_MISMATCHES
    )


def _parse_lines(
    part: pa.RecordBatch, leading_tokens: int, with_likeness: bool = False
) -> Columns:
    """Return each non-blank `line` with its masked `tokens` (32-bit hashes), their combined hash (`shape`) and its `leaf`."""
    lines, line_offsets = ragged.from_lists(pc.split_pattern(part["text"], "\n"))
    tokens = Words(lines)
    data, byte_offsets = ragged.from_binaries(tokens.values)
    is_variable = np.zeros(len(tokens.values), bool)
    is_variable[
        np.searchsorted(
            byte_offsets, np.flatnonzero(_IS_VARIABLE_BYTE.take(data)), "right"
        )
        - 1
    ] = True
    # Don't mask lines with only variables, such as a row of numbers: they would match any such line of the same length.
    is_variable &= np.repeat(
        ragged.row_sums(is_variable, tokens.offsets) < tokens.counts, tokens.counts
    )
    masked_hashes = np.where(is_variable, _WILDCARD, tokens.hashes)

    nonblank_indices = np.flatnonzero(tokens.counts)
    row_ids = ragged.lengths_to_row_ids(np.diff(line_offsets))[nonblank_indices]
    starts = tokens.offsets[nonblank_indices]
    counts = tokens.counts[nonblank_indices]
    hash_spans = SpanHasher(masked_hashes)
    doc_columns = {name: part[name].take(row_ids) for name in KEY}
    if with_likeness:
        doc_columns["likeness"] = _compute_minhash_signatures(
            tokens.hashes, tokens.offsets[line_offsets]
        )[row_ids]
    return doc_columns | {
        "line": nonblank_indices - line_offsets[row_ids],
        "leaf": mix_hash(counts)
        + hash_spans(starts, np.minimum(counts, leading_tokens)),
        "shape": hash_spans(starts, counts),
        "tokens": ragged.to_binaries(
            masked_hashes.astype(np.uint32), ragged.lengths_to_offsets(counts)
        ),
    }


def _fields(part: pa.RecordBatch) -> Columns:
    """Explode each shape into one row per token, where `field` is a hash of the leaf, position and token."""
    tokens, offsets = ragged.from_binaries(part["tokens"], np.uint32)
    counts = np.diff(offsets)
    row_ids = ragged.lengths_to_row_ids(counts)
    field_hashes = (
        mix_hash(ragged.concat_ranges(0, counts) << 32 | tokens)
        + part["leaf"].to_numpy().view(np.uint64)[row_ids]
    )
    return {name: part[name].take(row_ids) for name in ("shape", "texts")} | {
        "length": counts[row_ids],
        "field": field_hashes,
    }


def _find_frequent_keys(df: DataFrame, key: str, min_texts: int) -> DataFrame:
    """Return the values of `key` that occur in at least `min_texts` distinct texts."""
    return (
        df.select(key, "text_hash")
        .distinct()
        .groupBy(key)
        .count()
        .filter(F.col("count") >= min_texts)
        .select(key)
    )


@storing_result
def _mine_templates(lines: DataFrame, constant_percent: int) -> DataFrame:
    """Map each `shape` that shares enough tokens with other lines to a `template`, the hash of its constant fields.

    A shape's fields are ranked by support (`votes`), and the top `constant_percent` percent are always constant. A field
    with less than half the minimum support in that group is a variable.
    """
    text_counts = lines.groupBy("shape").agg(
        F.count_distinct("text_hash").alias("texts")
    )
    shapes = stored(
        lines.select("shape", "leaf", "tokens").distinct().join(text_counts, "shape")
    )
    fields = map_slices(
        shapes, _fields, "shape BIGINT, texts BIGINT, length INT, field BIGINT"
    )
    field_support = stored(
        fields.groupBy("field").agg(F.sum("texts").alias("votes")).filter("votes > 1")
    )
    fields_by_shape = fields.join(field_support, "field").groupBy("shape", "length")
    ranked = fields_by_shape.agg(
        F.sort_array(F.collect_list(F.struct("votes", "field")), asc=False).alias(
            "fields"
        )
    )
    min_constants = F.ceil(F.col("length") * float(constant_percent) / 100).cast("int")
    eligible = ranked.withColumn(
        "weakest", F.try_element_at("fields", min_constants).votes
    ).filter("weakest IS NOT NULL")
    constant_fields = F.filter(
        "fields", lambda field: 2 * field.votes >= F.col("weakest")
    )
    return eligible.select("shape", F.xxhash64(constant_fields).alias("template"))


@storing_result
def find_boilerplate(
    docs: DataFrame, options: TemplateOptions = TemplateOptions()
) -> DataFrame:
    """Return the key and boilerplate line indices (`dropped_lines`) of each document that has lines to remove."""
    texts = select_keyed_texts(docs)
    parse = partial(_parse_lines, leading_tokens=options.leading_tokens)
    leaves = map_slices(texts, parse, "text_hash BIGINT, leaf BIGINT")
    frequent_leaves = stored(_find_frequent_keys(leaves, "leaf", options.min_texts))
    lines = map_slices(
        texts, partial(parse, with_likeness=options.keep_first), _LINES_SCHEMA
    )
    lines = stored(lines.join(hint_shuffle_join(frequent_leaves), "leaf", "left_semi"))

    matched = stored(
        lines.join(_mine_templates(lines, options.constant_percent), "shape").drop(
            "shape", "leaf", "tokens"
        )
    )
    frequent_templates = _find_frequent_keys(matched, "template", options.min_texts)
    if options.keep_first:
        first_signature = F.min(
            F.struct(F.isnull("doc_id"), "doc_id", "likeness")
        ).likeness.alias("first")
        first_occurrences = stored(
            frequent_templates.join(
                matched.groupBy("template").agg(first_signature), "template"
            )
        )
        dropped_lines = matched.join(first_occurrences, "template").filter(
            _are_dissimilar(F.col("likeness"), F.col("first"))
        )
    else:
        dropped_lines = matched.join(stored(frequent_templates), "template")
    return dropped_lines.groupBy(*KEY).agg(
        F.sort_array(F.collect_set("line")).alias("dropped_lines")
    )


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines"
    )
    return F.array_join(
        F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
    )


def _clean_documents(docs: DataFrame, options: TemplateOptions) -> DataFrame:
    joined = join_document_results(docs, find_boilerplate(docs, options))
    dropped_lines = F.col("dropped_lines")
    stripped_text = evaluate_once(
        F.split(sanitize_text("document.text"), "\n"), _join_remaining_lines
    )
    # Wrap the text in a single-row generator so that a downstream filter doesn't recompute it.
    text = F.explode_outer(
        F.array(
            F.when(dropped_lines.isNull(), F.col("document.text")).otherwise(
                stripped_text
            )
        )
    )
    return joined.select(
        "doc_id",
        text.alias("text"),
        F.coalesce(dropped_lines, F.array()).alias("dropped_lines"),
        "document",
    )


def strip_boilerplate(
    docs: DataFrame, options: TemplateOptions = TemplateOptions()
) -> DataFrame:
    """Remove lines that match recurring templates from every document.

    Texts are split on line feeds and tokenised into words. Blank lines are always kept. Duplicate texts and repeated
    lines within a text count only once, since neither indicates boilerplate.

    Returns one row per document: `doc_id`, the cleaned `text`, and `dropped_lines` (zero-based indices). A text with no
    dropped lines is unchanged, even if null; a text with all lines dropped becomes an empty string.
    """
    return _clean_documents(docs, options).drop("document")


def drop_boilerplate(
    docs: DataFrame, options: TemplateOptions = TemplateOptions()
) -> DataFrame:
    """Strip boilerplate from the texts in `docs` and drop the rows that contained only boilerplate."""
    cleaned_docs = _clean_documents(docs, options).filter(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return cleaned_docs.select(
        F.col("document").withField("text", F.col("text")).alias("edited")
    ).select("edited.*")
