import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.fm_index import FmIndex, WaveletTree
from rowferry.llm.queries import repeated_passages
from rowferry.llm.repeated_passages import SHARD_WORDS, remove_repeated_passages
from tests.comparing import assert_matches_sql, collect_sorted
from tests.llm.corpus import documents, random_text, random_words, statement, words_of

ROWS_WITH_OWNERS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=25), st.integers(0, 4)),
    min_size=1,
    max_size=6,
)
RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def flatten_rows(rows_with_owners):
    rows, owners = zip(*rows_with_owners)
    return (
        np.array(sum(rows, []), np.int32),
        ragged.lengths_to_offsets(np.array(list(map(len, rows)))),
        np.array(owners),
    )


def brute_force_remove_passages(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, passage in enumerate(windows)
            if passage in seen
            for offset in range(window)
        }
        seen.update(windows)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def test_wavelet_tree_rank_and_range_minimum_queries():
    values = np.random.default_rng(0).integers(0, 11, 128)
    tree = WaveletTree(values, 11)
    positions = np.arange(129)
    for value in range(11):
        ranks = tree.descend(np.full(129, value), positions)
        assert (ranks - ranks[0]).tolist() == ragged.lengths_to_offsets(
            values == value
        ).tolist()
    minima = tree.smallest(np.stack([positions[:-5], positions[5:]]))
    assert minima.tolist() == [min(values[n : n + 5]) for n in range(124)]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(ROWS_WITH_OWNERS, ROWS_WITH_OWNERS)
def test_matching_statistics_match_brute_force(indexed, queries):
    def longest_match_length(suffix, query_owner):
        earlier_rows = [bytes(row) for row, owner in indexed if owner < query_owner]
        return max(
            (
                n
                for n in range(len(suffix) + 1)
                if any(bytes(suffix[:n]) in row for row in earlier_rows)
            ),
            default=0,
        )

    actual = FmIndex(*flatten_rows(indexed), alphabet_size=3).matching_statistics(
        *flatten_rows(queries)
    )
    assert actual.tolist() == [
        longest_match_length(row[start:], query_owner)
        for row, query_owner in queries
        for start in range(len(row))
    ]


@pytest.mark.parametrize(
    "window, vocabulary, shard_words",
    [(50, 1000, SHARD_WORDS), (8, 3, 300), (50, 1000, 2)],
)
def test_overlapping_texts_match_brute_force_for_any_shard_size(
    spark, as_if_large, window, vocabulary, shard_words
):
    rng = random.Random(window)
    source = random_words(0, 10 * window, vocabulary) + ["a", "b"] * 2 * window

    def make_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * window)] + random_words(
            rng.random(), rng.randrange(9)
        )

    texts = [
        " ".join(make_fragment() + make_fragment() + make_fragment()) for _ in range(60)
    ]
    texts += rng.sample(texts, 5)
    docs = documents(spark, rng.sample(list(enumerate(texts)), len(texts)))
    assert collect_sorted(
        remove_repeated_passages(docs, window, shard_words), *RESULT_COLUMNS
    ) == list(brute_force_remove_passages(texts, window))


def test_removes_only_cross_document_repeats_of_at_least_fifty_words(spark):
    passage = random_text(0, 50)
    short_passage = random_text(1, 49)
    texts = [
        f"{passage} x {passage} {short_passage}",
        f"y {short_passage}\n{passage} z".replace(" ", "\t "),
        passage.upper(),
    ]
    cleaned = remove_repeated_passages(documents(spark, enumerate(texts)))
    assert collect_sorted(cleaned, "doc_id", "removed", "text") == [
        (0, [], texts[0]),
        (1, [{"start": 50, "length": 50}], f"y {short_passage} z"),
        (2, [], texts[2]),
    ]


def test_handles_edge_case_documents(spark):
    passage = random_text(0, 60)
    long_text = random_text(1, 200_000)
    docs = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, None),
        (3, " "),
        (4, passage),
        (4, "own"),
        (4, passage),
    ]
    docs += [(5, f"{long_text} {passage}"), (6, "same " * 100_000), (7, "same " * 70)]
    assert collect_sorted(
        remove_repeated_passages(documents(spark, docs)), *RESULT_COLUMNS
    ) == [
        *((doc_id, 60, 0, passage) for doc_id in (None, 1, 1)),
        (2, 0, 0, ""),
        (3, 0, 0, ""),
        (4, 1, 0, "own"),
        *[(4, 60, 60, "")] * 2,
        (5, 200_060, 60, long_text),
        (6, 100_000, 0, ("same " * 100_000).strip()),
        (7, 70, 70, ""),
    ]
    assert collect_sorted(remove_repeated_passages(documents(spark, []))) == []


def test_sample_corpus_matches_sql(spark, larger_sample_dir):
    assert_matches_sql(
        repeated_passages(spark, larger_sample_dir),
        statement("repeated_passages"),
        larger_sample_dir,
    )
