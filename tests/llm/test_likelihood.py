import zlib
from collections import Counter
from math import exp, log, log10, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowferry.llm.kernels.lattice import Lattice, PieceTrie
from rowferry.llm.likelihood import COMMON_WORDS, SubwordModel, score_likelihood
from rowferry.llm.queries import (
    SUBWORD_VOCABULARY,
    in_fold,
    likelihood_scores,
    read_table,
)
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    ascii_lower,
    vocabulary_file,
    words_of,
)

WEIGHTS = dict.fromkeys((bytes([byte]) for byte in range(256)), 1)
WEIGHTS |= {
    b"a": 90,
    b"b": 60,
    b" a": 50,
    b"ab": 40,
    b"ba": 30,
    b" aba": 20,
    "é".encode(): 10,
}
END = 0.01
PIECE_PROBABILITIES = {
    piece: (1 - END) * weight / sum(WEIGHTS.values())
    for piece, weight in WEIGHTS.items()
}
MODEL = SubwordModel.from_scores(
    {piece: log(weight) for piece, weight in WEIGHTS.items()}, END
)
BASE_SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def segmentations(data):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in PIECE_PROBABILITIES:
            yield from ([data[:size], *rest] for rest in segmentations(data[size:]))


def probability(pieces):
    return prod(PIECE_PROBABILITIES[piece] for piece in pieces)


def reference_base_scores(docs, is_training_doc):
    tokenized_docs = [
        (doc_id, [*words_of(ascii_lower(text)), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    scored = [
        (doc_id, tokens, sum(log10((counts[token] + 0.5) / total) for token in tokens))
        for doc_id, tokens in tokenized_docs
    ]
    rows = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            score,
        )
        for doc_id, tokens, score in scored
    ]
    return [(*row[:-1], pytest.approx(row[-1])) for row in sort_rows(rows)]


def test_lattice_sums_over_all_segmentations():
    words = ["a", "abab", "babaxab", "éa木"]
    counts = np.array([1, 2, 3, 4])
    lattice = Lattice(pa.array(words), PieceTrie(list(PIECE_PROBABILITIES)))
    scores = np.log(list(PIECE_PROBABILITIES.values()))
    word_segmentations = [list(segmentations(f" {word}".encode())) for word in words]
    assert lattice.log_marginals(scores) == pytest.approx(
        [log(sum(map(probability, candidates))) for candidates in word_segmentations]
    )

    expected = Counter()
    for count, candidates in zip(counts, word_segmentations):
        for pieces, piece in (
            (pieces, piece) for pieces in candidates for piece in pieces
        ):
            expected[piece] += (
                count * probability(pieces) / sum(map(probability, candidates))
            )
    assert lattice.expected_counts(scores, counts) == pytest.approx(
        [expected[piece] for piece in PIECE_PROBABILITIES]
    )


@pytest.mark.parametrize("common_words", [0, 2, COMMON_WORDS])
def test_scores_match_marginal_likelihood_for_any_broadcast_size(spark, common_words):
    docs = [
        (None, "b"),
        (1, "Ab ab\tab"),
        (2, None),
        (3, " "),
        (4, "ba é ab"),
        (4, "ba é ab"),
        (5, "É xa ab"),
    ]
    scored = score_likelihood(
        documents(spark, docs), MODEL, F.col("doc_id") < 5, 0, common_words
    )
    assert collect_sorted(scored, *BASE_SCORE_COLUMNS) == reference_base_scores(
        docs, lambda doc_id: doc_id in (1, 2, 3, 4)
    )
    encoded_texts = (
        "".join(f" {word}" for word in words_of(ascii_lower(text))).encode()
        for _, text in docs
    )
    marginals = [
        log10(END * sum(map(probability, segmentations(data))))
        for data in encoded_texts
    ]
    assert [
        score for _, score in collect_sorted(scored, "doc_id", "score")
    ] == pytest.approx(marginals)


def test_very_long_texts_and_words_do_not_underflow(spark):
    docs = documents(spark, [(1, "x " * 500_000), (2, "x" * 999_999), (3, "ab" * 9000)])
    scores = dict(
        collect_sorted(score_likelihood(docs, MODEL, iterations=0), "doc_id", "score")
    )
    assert [scores[1], scores[2]] == pytest.approx(
        [10**6 * log10(PIECE_PROBABILITIES[b"x"]) + log10(END)] * 2
    )
    assert 9000 * log10(PIECE_PROBABILITIES[b"ab"]) < scores[3] < 0


def test_handles_empty_training_set_and_empty_input(spark):
    scored = score_likelihood(documents(spark, [(1, "x")]), MODEL, F.lit(False))
    assert collect_sorted(scored) == [
        (
            1,
            2,
            0,
            0,
            pytest.approx(0),
            pytest.approx(log10(PIECE_PROBABILITIES[b"x"] ** 2 * END)),
        )
    ]
    assert collect_sorted(score_likelihood(documents(spark, []), MODEL)) == []


def test_sample_corpus_base_scores_match_reference_and_adaptation_improves_held_out_likelihood(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents")
    adapted = likelihood_scores(spark, sample_dir)
    expected = reference_base_scores(
        collect_sorted(docs, "doc_id", "text"),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1,
    )
    assert collect_sorted(adapted, *BASE_SCORE_COLUMNS) == expected

    model = SubwordModel.from_sentencepiece(vocabulary_file(SUBWORD_VOCABULARY))
    assert sum(map(exp, model.scores)) == pytest.approx(1)
    unadapted = score_likelihood(docs.filter(in_fold(1)), model, iterations=0)
    assert (
        collect_sorted(unadapted, "sum(score)")
        < collect_sorted(adapted.filter("held_out"), "sum(score)")
        < [(0,)]
    )
