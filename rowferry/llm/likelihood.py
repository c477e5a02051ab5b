"""Compute document likelihoods under a subword unigram model, marginalised over all segmentations.

Pieces never cross word boundaries, so a document's lattice factorises into per-word lattices. Each distinct word in the
corpus is therefore scored once, and a document's score is the sum of its word scores. A word-level unigram model is
also evaluated as a baseline. Both models lowercase ASCII letters only.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from math import log, log10
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.documents import select_keyed_texts, repartition_if_small
from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.lattice import Lattice, PieceTrie
from rowferry.llm.kernels.words import Words
from rowferry.llm.storage import stored, storing_result
from rowferry.llm.tasks import Columns, map_partitions, map_slices
from rowferry.sizes import collect_bounded

# Limits on the number and byte length of the frequent words whose scores are broadcast. All other words use a join.
COMMON_WORDS, _COMMON_WORD_BYTES = 500_000, 64
# A lattice needs several hundred times the memory of its words. Word counting needs far less and benefits from large slices.
_LATTICE_SLICE_BYTES = 256 << 10
_WORD_SLICE_BYTES = 8 << 20
# The vocabulary's original scores act as a prior, weighted by this average pseudocount per piece.
_PRIOR_COUNT_PER_PIECE = 1.0
# Words are never empty, so the empty string is a safe end-of-text sentinel in the word counts.
_END_TOKEN = ""


@dataclass(frozen=True)
class SubwordModel:
    """Unigram model over subword pieces. `scores` are natural log probabilities; the last is for the end-of-text token."""

    trie: PieceTrie
    scores: np.ndarray

    @classmethod
    def from_scores(
        cls, piece_scores: Mapping[bytes, float], end_probability: float = 1e-3
    ) -> Self:
        """Build a model from log weights. Word-initial pieces start with a space.

        Missing single-byte pieces are added with the lowest weight (byte fallback), so that every text can be scored.
        """
        valid_scores = {
            piece: score
            for piece, score in piece_scores.items()
            if piece and b" " not in piece[1:]
        }
        vocabulary = (
            dict.fromkeys(
                (bytes([byte]) for byte in range(256)), min(valid_scores.values())
            )
            | valid_scores
        )
        weights = np.array(list(vocabulary.values()))
        scores = weights - np.logaddexp.reduce(weights) + log(1 - end_probability)
        return cls(PieceTrie(list(vocabulary)), np.append(scores, log(end_probability)))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load pieces and scores from a SentencePiece model file.

        Unigram vocabulary scores are log probabilities. BPE vocabulary scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(processor))
            if not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_byte(i)
            )
        ]
        scores = np.array(processor.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 1.0)
        pieces = (
            piece.replace("▁", " ").encode() for piece in processor.id_to_piece(ids)
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    def adapted(self, word_counts: DataFrame, n_texts: int, iterations: int) -> Self:
        """Re-estimate piece scores by expectation maximisation on the (`word`, `count`) rows from `n_texts` texts."""
        model = self
        prior_counts = np.exp(self.scores) * len(self.scores) * _PRIOR_COUNT_PER_PIECE
        for _ in range(iterations):
            counts = prior_counts + model._expected_counts(word_counts)
            counts[-1] += n_texts
            model = replace(self, scores=np.log(counts / counts.sum()))
        return model

    def _expected_counts(self, word_counts: DataFrame) -> np.ndarray:
        broadcast_model = word_counts.sparkSession.sparkContext.broadcast(self)

        def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            model = broadcast_model.value
            sums = np.zeros(len(broadcast_model.value.scores))
            for batch in batches:
                sums += Lattice(batch["word"], model.trie).expected_counts(
                    model.scores, batch["count"].to_numpy()
                )
            yield {"piece": np.flatnonzero(sums), "count": sums[sums > 0]}

        partial_counts = map_partitions(
            word_counts,
            accumulate_counts,
            "piece INT, count DOUBLE",
            _LATTICE_SLICE_BYTES,
        )
        totals = (
            partial_counts.groupBy("piece").agg(F.sum("count").alias("count")).toArrow()
        )
        return np.bincount(
            totals["piece"].to_numpy(), totals["count"].to_numpy(), len(self.scores)
        )

    def score_words(self, word_counts: DataFrame) -> DataFrame:
        """Add a `score` column with the word's log10 marginal probability to each (`word`, `count`) row."""
        broadcast_model = word_counts.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            marginals = Lattice(
                batch["word"], broadcast_model.value.trie
            ).log_marginals(broadcast_model.value.scores)
            return {
                "word": batch["word"],
                "count": batch["count"],
                "score": marginals / log(10),
            }

        return map_slices(
            word_counts,
            score_batch,
            "word STRING, count BIGINT, score DOUBLE",
            _LATTICE_SLICE_BYTES,
        )


class _TrainingTotals(NamedTuple):
    """Aggregate counts over the training documents, including one end-of-text token per document."""

    texts: int
    tokens: int
    distinct_tokens: int


def _count_words(part: pa.RecordBatch) -> Columns:
    """Return each distinct word and the end-of-text token with its count in the training texts, which may be 0."""
    words = Words(pc.ascii_lower(part["text"]))
    is_training = part["trains"].to_numpy(zero_copy_only=False)
    vocabulary, word_ids = words.encoded()
    counts = np.bincount(
        word_ids[np.repeat(is_training, words.counts)], minlength=len(vocabulary)
    )
    tokens = pa.concat_arrays([vocabulary, pa.array([_END_TOKEN], vocabulary.type)])
    return {"word": tokens, "count": np.append(counts, is_training.sum())}


def _collect_frequent_words(word_scores: DataFrame, max_words: int) -> pa.Table:
    """Collect the most frequent words, using the lowest power-of-two count threshold that keeps at most `max_words`."""
    candidates = word_scores.filter(
        f"count > 0 AND octet_length(word) <= {_COMMON_WORD_BYTES}"
    )
    count_bucket = F.length(F.bin("count"))
    histogram = sorted(
        collect_bounded(candidates.groupBy(count_bucket).count(), "powers of two", 64),
        reverse=True,
    )
    n_buckets = np.count_nonzero(
        np.cumsum([n_words for _, n_words in histogram]) <= max_words
    )
    return (
        candidates.filter(
            count_bucket.isin([bucket for bucket, _ in histogram[:n_buckets]])
        )
        .toArrow()
        .combine_chunks()
    )


def _aggregate_word_scores(
    texts: DataFrame, word_scores: DataFrame, common_words: int
) -> DataFrame:
    """Return each text's `doc_id` and `n_words`, with `known`, `log_counts` and `score` summed over its words.

    Frequent words use a map-side broadcast lookup. Only rare words are shuffled, so the join has no hot keys.
    """
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(word_scores, common_words)
    )

    def score_frequent_words(batch: pa.RecordBatch) -> Columns:
        words = Words(pc.ascii_lower(batch["text"]))
        lookup = broadcast_lookup.value
        word_ids = pc.index_in(words.values, lookup["word"]).fill_null(-1).to_numpy()
        counts = lookup["count"].to_numpy()
        terms = {
            "known": counts > 0,
            "log_counts": np.log10(counts + 0.5),
            "score": lookup["score"].to_numpy(),
        }
        sums = {
            name: ragged.row_sums(np.append(term, 0)[word_ids], words.offsets)
            for name, term in terms.items()
        }
        rare_indices = np.flatnonzero(word_ids < 0)
        rare_words = ragged.to_lists(
            words.values.take(rare_indices),
            np.searchsorted(rare_indices, words.offsets),
        )
        return sums | {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "rare_words": rare_words,
        }

    schema = "doc_id BIGINT, n_words BIGINT, known BIGINT, log_counts DOUBLE, score DOUBLE, rare_words ARRAY<STRING>"
    partial_sums = map_slices(
        texts.select("doc_id", "text"), score_frequent_words, schema, _WORD_SLICE_BYTES
    )
    partial_sums = stored(
        partial_sums.withColumn("row_id", F.monotonically_increasing_id())
    )
    rare_scores = partial_sums.select(
        "row_id", F.explode("rare_words").alias("word")
    ).join(word_scores, "word")
    terms = {
        "known": "int(count > 0)",
        "log_counts": "log10(count + 0.5D)",
        "score": "score",
    }
    rare_sums = rare_scores.groupBy("row_id").agg(
        *(F.expr(f"sum({term}) AS rare_{name}") for name, term in terms.items())
    )
    sum_exprs = (f"{name} + zeroifnull(rare_{name}) AS {name}" for name in terms)
    return (
        partial_sums.drop("rare_words")
        .join(rare_sums, "row_id", "left")
        .selectExpr("doc_id", "n_words", *sum_exprs)
    )


@storing_result
def score_likelihood(
    docs: DataFrame,
    model: SubwordModel,
    is_training: Column | None = None,
    iterations: int = 2,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Score every document after training on the rows where `is_training` is true (all rows by default).

    `model` is adapted for `iterations` EM steps; 0 leaves it unchanged. A document's tokens are its words plus an
    end-of-text token, so an empty or null text gets that token's probability. `common_words` doesn't affect the result.

    Returns one row per document: `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total
    training tokens), and two log10 probabilities: `score` under the subword model, and `base_score` under the token
    frequencies, with add-0.5 smoothing and a single shared entry for all out-of-vocabulary tokens.
    """
    training_flag = (
        F.lit(True) if is_training is None else F.coalesce(is_training, F.lit(False))
    )
    texts = select_keyed_texts(docs, training_flag.alias("trains"))
    partial_counts = map_slices(
        texts.select("text", "trains"),
        _count_words,
        "word STRING, count BIGINT",
        _WORD_SLICE_BYTES,
    )
    token_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_end_token = F.col("word") == _END_TOKEN
    agg_exprs = (
        F.sum(F.when(is_end_token, F.col("count"))),
        F.sum("count"),
        F.count_if(F.col("count") > 0),
    )
    totals = _TrainingTotals(*token_counts.agg(*map(F.zeroifnull, agg_exprs)).first())

    word_counts = repartition_if_small(token_counts.filter(~is_end_token))
    model = model.adapted(word_counts.filter("count > 0"), totals.texts, iterations)
    doc_scores = _aggregate_word_scores(
        texts, stored(model.score_words(word_counts)), common_words
    )
    n_tokens = F.col("n_words") + 1
    log_total = log10(totals.tokens + 0.5 * (totals.distinct_tokens + 1))
    return doc_scores.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known") + int(totals.texts > 0)).alias("n_known"),
        F.lit(totals.tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + log10(totals.texts + 0.5) - n_tokens * log_total).alias(
            "base_score"
        ),
        (F.col("score") + float(model.scores[-1]) / log(10)).alias("score"),
    )
