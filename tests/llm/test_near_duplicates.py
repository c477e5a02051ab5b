import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import near_duplicates as module
from rowferry.llm.components import connected_components
from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.sketches import Similarity, bit_sketches, signatures
from rowferry.llm.kernels.words import mix_hash
from rowferry.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from rowferry.llm.queries import near_duplicates
from tests.builders import create_df
from tests.comparing import assert_matches_sql, collect_sorted
from tests.llm.corpus import (
    documents,
    ascii_lower,
    random_text,
    random_words,
    statement,
    words_of,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, similarity):
    """Return the near-duplicate groups and similar pairs by comparing every pair of texts."""

    def get_shingles(words):
        width = min(len(words), similarity.shingle_words)
        return {
            tuple(words[i : i + width]) for i in range(len(words) - width + 1) if words
        }

    def are_similar(a, b):
        return bool(a) and 100 * len(a & b) >= similarity.percent * len(a | b)

    shingles = dict(
        enumerate(get_shingles(words_of(ascii_lower(text))) for text in texts)
    )
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if are_similar(shingles[a], shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    duplicate_ids = {b for a, b in edges if shingles[a] == shingles[b]}
    output_edges = [
        (a, b)
        for a, b in edges
        if a not in duplicate_ids
        and (b not in duplicate_ids or shingles[a] == shingles[b])
    ]
    pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in output_edges
    ]
    return [(n, len(shingles[n]), roots[n]) for n in shingles], pairs


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([51, 70, 80, 95, 100]),
    st.sampled_from([0, 4, 30]),
)
def test_sets_at_similarity_threshold_share_required_signatures(
    n_common, split_ratio, percent, hash_shift
):
    n_different = n_common * 100 // percent - n_common
    hashes = mix_hash(np.arange(n_common + n_different)) >> hash_shift
    a = np.sort(hashes[: n_common + int(n_different * split_ratio)])
    b = np.sort(hashes[int(n_different * split_ratio) :])
    shingles = np.concatenate([a, b])
    offsets = ragged.lengths_to_offsets(np.array([len(a), len(b)]))

    band_signatures = signatures(shingles, offsets, percent, spare=1.5)
    entries = list(
        zip(
            band_signatures.bands,
            band_signatures.needed,
            map(set, np.split(band_signatures.values, band_signatures.offsets[1:-1])),
        )
    )
    assert any(
        x[0] == y[0] and len(x[2] & y[2]) >= max(x[1], y[1])
        for x, y in combinations(entries, 2)
    )
    assert (
        np.bitwise_count(
            np.bitwise_xor(*np.split(bit_sketches(shingles, offsets), 2)).view("u8")
        ).sum()
        <= n_different
    )


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(60, 1)])
def test_incrementally_mutated_texts_match_brute_force(
    spark, as_if_large, monkeypatch, similarity
):
    monkeypatch.setattr(module, "TILE_SIDE", 3)
    rng = random.Random(1)
    variants = [
        random_words(size, size, vocabulary=2000) for size in (2, 9, 36, 70, 135, 300)
    ]
    for seed in range(400):
        words = list(rng.choice(variants))
        start, size = rng.randrange(len(words) + 1), max(len(words) // 4, 1)
        words[start : start + rng.randint(0, size)] = random_words(
            (seed,), rng.randint(0, size), vocabulary=2000
        )
        variants.append(words)
    texts = [" ".join(words) for words in rng.sample(variants, len(variants))]
    docs, (groups, pairs) = documents(
        spark, enumerate(texts)
    ), brute_force_near_duplicates(texts, similarity)
    assert collect_sorted(near_duplicate_groups(docs, similarity)) == groups
    assert collect_sorted(similar_pairs(docs, similarity)) == pairs


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = random_words(0, 104)
    long_text = random_text(1, 100_000)
    texts = [" ".join(words), " ".join(words[:84]).upper(), " ".join(words[21:])]
    texts += [
        f"{long_text} {random_text(2, 9000)}",
        f"{long_text} {random_text(3, 9000)}",
        f"{long_text} {random_text(4, 30_000)}",
    ]
    groups = collect_sorted(near_duplicate_groups(documents(spark, enumerate(texts))))
    assert groups == [
        (0, 100, 0),
        (1, 80, 0),
        (2, 79, 2),
        (3, 108_996, 3),
        (4, 108_996, 3),
        (5, 129_996, 5),
    ]


def test_groups_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    original_verify = module._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(module, "_verified", count_and_verify)
    similar_texts = [
        f"{random_text(0, 150)} {random_text((n,), 3)}" for n in range(1500)
    ]
    partial_overlaps = [
        f"{random_text(0, 100)} {random_text((n, n), 100)}" for n in range(1500)
    ]
    groups = near_duplicate_groups(
        documents(
            spark,
            enumerate(similar_texts + [similar_texts[0]] * 1500 + partial_overlaps),
        )
    )
    assert collect_sorted(groups, "doc_id", "component_id") == [
        (n, n if n >= 3000 else 0) for n in range(4500)
    ]
    assert sum(pair_counts) < 3 * len(similar_texts)


def test_handles_edge_case_documents(spark):
    retained_rows = [
        (None, "alone"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "other"),
        (6, "É"),
    ]
    docs = documents(
        spark,
        [
            *retained_rows,
            (None, "A  B"),
            (4, "a b"),
            (5, "a\tB"),
            (2, ""),
            (7, "é"),
            (7, "é"),
        ],
    )
    assert collect_sorted(near_duplicate_groups(docs).distinct()) == [
        (None, 1, None),
        (None, 1, 4),
        *((n, 0, n) for n in (1, 2, 3)),
        *((n, 1, root) for n, root in ((4, 4), (5, 4), (6, 6), (7, 7))),
    ]
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        documents(spark, [*retained_rows, (7, "é")])
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(near_duplicate_groups(documents(spark, []))) == []


def test_connected_components_of_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((n, 199) for n in range(100, 200)), (7, 7)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    expected = [
        (node, root)
        for node, root in reference_connected_components(range(400), edges).items()
        if node != root
    ]
    assert (
        collect_sorted(
            connected_components(create_df(spark, "a BIGINT, b BIGINT", edges * 2))
        )
        == expected
    )


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicates(spark, sample_dir), statement("near_duplicates"), sample_dir
    )
