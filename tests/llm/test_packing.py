import json
import random
import sys
import unicodedata
import zlib
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rowferry.llm import tokenizing
from rowferry.llm.kernels import ragged
from rowferry.llm.packing import BestFitPacker, assemble_sequences, pack
from rowferry.llm.queries import TOKENIZER, packed_pieces, read_table
from rowferry.llm.tokenizing import WordwiseEncoder, tokenize_in_pieces
from tests.builders import create_df
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    random_text,
    vocabulary_file,
    with_conflicting_columns,
)

FRAGMENTS = [*"aB7.'é́Σİ木🙂 \t\n\v\r\x1c\x85\xa0\0", "'s", "<|endoftext|>", "</w>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_file(TOKENIZER))


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    return WordwiseEncoder(tokenizer.to_str(), memo_bytes=2000)


def reference_chunks(tokenizer, docs, chunk_size):
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), chunk_size):
            yield doc_id, start // chunk_size, start, len(
                ids[start : start + chunk_size]
            ), ids[start : start + chunk_size].tobytes()


def assert_matches_tokenizer(encoder, tokenizer, texts):
    encoded = ragged.to_lists(*encoder(pa.array(texts, pa.string()))).to_pylist()
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def reference_best_fit(sizes, capacity, open_bins):
    """Yield each item's offset within its bin under best-fit packing."""
    bin_loads = []
    for size in sizes:
        load = max((load for load in bin_loads if load + size <= capacity), default=0)
        yield load
        if load:
            bin_loads.remove(load)
        if load + size < capacity:
            bin_loads = sorted(bin_loads)[: open_bins - 1] + [load + size]


def count_gapless_sequences(packed, capacity):
    sequences = [
        list(rows)
        for _, rows in groupby(
            collect_sorted(packed, "sequence_id", "offset", "length"), itemgetter(0)
        )
    ]
    for pieces in sequences:
        *offsets, total = accumulate((length for _, _, length in pieces), initial=0)
        assert [offset for _, offset, _ in pieces] == offsets
        assert total <= capacity
    return len(sequences)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4)
)
def test_wordwise_encoding_matches_full_text_encoding(
    tokenizer, forgetful_encoder, texts
):
    encoded = ragged.to_lists(
        *forgetful_encoder(pa.array(texts, pa.string()))
    ).to_pylist()
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_is_encoded_once_regardless_of_case_and_punctuation(
    tokenizer, monkeypatch
):
    recorded_texts = []
    original_encode = tokenizing._encode

    def record_and_encode(tokenizer, texts):
        texts = list(texts)
        recorded_texts.extend(texts)
        return original_encode(tokenizer, texts)

    monkeypatch.setattr(tokenizing, "_encode", record_and_encode)
    encoder = WordwiseEncoder(tokenizer.to_str())
    assert_matches_tokenizer(encoder, tokenizer, ["fähre Fähre fähre,", "(FÄHRE)!"])
    assert_matches_tokenizer(encoder, tokenizer, ["«Fähre» auto-fähre/42"])
    assert " ".join(recorded_texts).lower().count("fähre") == 1


def test_word_splitting_matches_tokenizer_across_unicode(tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, sys.maxunicode, 997),
    ]
    words = [f"A{character * 2}.{character}7" for character in map(chr, code_points)]
    texts = [" ".join(words[i : i + 100]) for i in range(0, len(words), 100)]
    assert_matches_tokenizer(WordwiseEncoder(tokenizer.to_str()), tokenizer, texts)


def test_decomposed_characters_are_composed_before_encoding(tokenizer):
    composed = (
        text
        for text in map(chr, range(sys.maxunicode))
        if not unicodedata.is_normalized("NFD", text)
    )
    texts = [unicodedata.normalize("NFD", character) for character in composed]
    assert_matches_tokenizer(WordwiseEncoder(tokenizer.to_str()), tokenizer, texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config.update(normalizer=None),
        lambda config: config.update(pre_tokenizer={"type": "WhitespaceSplit"}),
        lambda config: config["model"].update(end_of_word_suffix=None),
        lambda config: config["model"].update(ignore_merges=True),
        lambda config: config["added_tokens"][0].update(
            content="rry,4", normalized=True
        ),
        lambda config: config["added_tokens"][0].update(content="RRY,4"),
    ],
)
def test_wordwise_encoding_matches_tokenizer_with_modified_config(tokenizer, change):
    config = json.loads(tokenizer.to_str())
    change(config)
    config_json = json.dumps(config)
    texts = ["The FERRY,42 isn't in", "", "ferry,42"]
    assert_matches_tokenizer(
        WordwiseEncoder(config_json), Tokenizer.from_str(config_json), texts
    )


@pytest.mark.parametrize(
    "name, wordwise", [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_are_chunked_only_if_too_long(spark, name, wordwise):
    docs = [
        (None, "x"),
        (1, None),
        (2, ""),
        *[(3, "a" + " a" * 6)] * 2,
        (4, "a" + " a" * 7),
        (5, random_text(0, 20_000)),
    ]
    pieces = tokenize_in_pieces(
        documents(spark, docs), vocabulary_file(name), 0, 8, wordwise
    )
    assert collect_sorted(pieces) == sort_rows(
        reference_chunks(Tokenizer.from_file(vocabulary_file(name)), docs, 8)
    )


def test_wordwise_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_in_pieces(
            documents(spark, []), vocabulary_file("byte_bpe_50k.json"), 0, wordwise=True
        )


def test_fullest_bin_is_closed_first():
    # The third item closes the bin with load 8, so the last item goes to the next-best fit.
    assert list(map(BestFitPacker(10, open_bins=2).place, [6, 8, 7, 2])) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bitset_bin_lookup_matches_linear_search(sizes, open_bins):
    packer = BestFitPacker(12, open_bins)
    assert [packer.place(size)[1] for size in sizes] == list(
        reference_best_fit(sizes, 12, open_bins)
    )


def test_partitioned_packing_places_every_row_and_preserves_other_columns(spark):
    rows = [
        (None, length) for length in random.Random(0).choices(range(1, 101), k=3000)
    ]
    pieces = with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, length INT", rows)
    )
    packed = pack(pieces, capacity=100, open_bins=200, lane_pieces=1000)
    assert (
        count_gapless_sequences(packed, 100)
        <= 1.05 * sum(length for _, length in rows) / 100
    )
    assert collect_sorted(packed.drop("sequence_id", "offset")) == collect_sorted(
        pieces.drop("sequence_id", "offset")
    )
    assert collect_sorted(pack(pieces.limit(0))) == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(PythonException, match="1 to 10 tokens"):
        pack(create_df(spark, "length INT", [(length,)]), capacity=10).collect()


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = documents(spark, [(n, random_text(n, n)) for n in range(20)])
    packed = pack(
        tokenize_in_pieces(docs, vocabulary_file(TOKENIZER), 0, 32), capacity=32
    )
    sequences = dict(
        collect_sorted(assemble_sequences(packed), "sequence_id", "token_ids")
    )
    for sequence_id, offset, ids in collect_sorted(
        packed, "sequence_id", "offset", "token_ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_sample_corpus_packing_is_near_optimal(spark, tokenizer, sample_dir):
    packed = packed_pieces(spark, sample_dir)
    docs = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_chunks(tokenizer, docs, 2048)
    ]
    assert (
        collect_sorted(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_gapless_sequences(packed, 2048)
        <= ceil(sum(piece[3] for piece in expected) / 2048) + 1
    )
