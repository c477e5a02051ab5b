"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from rowferry.llm.documents import select_keyed_texts
from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.character_runs import RUN_END, RunSplitter, encodes_by_runs
from rowferry.llm.kernels.words import Words, hash_strings
from rowferry.llm.tasks import Columns, map_slices

SEQUENCE_TOKENS = 2048

# Per-worker memory budget for caching the token ids of words and character runs.
MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 500
_SLICE_BYTES = 6 << 20
_PROBE_TEXT = "It's  two,\nor 3.5\tWORDS "
_BYTE_LEVEL_SPACE = "\u0120"

# The flattened token ids of a batch of strings, and each string's offsets into them.
Encoded = tuple[np.ndarray, np.ndarray]


def _encode(tokenizer: Tokenizer, texts: Iterable[str]) -> Encoded:
    # Only the batch API can skip token offset tracking. A batch size of one keeps the work on the task's own core.
    rows = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
        )
        for text in texts
    ]
    return np.concatenate([np.empty(0, "<u4"), *rows]), ragged.lengths_to_offsets(
        np.fromiter(map(len, rows), np.int64)
    )


def _encode_joined(
    tokenizer: Tokenizer, strings: pa.Array, separator: str
) -> np.ndarray:
    """Encode `strings`, each followed by `separator`, into a flat array of token ids."""
    bounds = np.append(np.arange(0, len(strings), _WORDS_PER_CALL), len(strings))
    joined_texts = pc.binary_join(
        ragged.to_lists(strings, bounds), separator
    ).to_pylist()
    return _encode(tokenizer, (text + separator for text in joined_texts))[0]


class _CachingEncoder:
    """Encodes non-empty strings, calling `encode` only for cache misses."""

    def __init__(self, encode: Callable[[pa.Array], Encoded], max_bytes: int):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def _forget(self) -> None:
        # Each hash slot holds the index of the last string cached for it. Index 0 is a sentinel that never matches.
        self._slots = np.zeros(self._max_bytes // 8 + 1, np.int32)
        self._strings, self._ids, self._offsets = (
            pa.array([""]),
            np.empty(0, "<u4"),
            np.zeros(2, np.int64),
        )

    def _learn(self, strings: pa.Array) -> None:
        ids, offsets = self._encode(strings)
        self._strings = pa.concat_arrays([self._strings, strings])
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)

    def __call__(self, strings: pa.Array) -> Encoded:
        if (
            self._strings.nbytes + self._ids.nbytes + self._offsets.nbytes
            > self._max_bytes
        ):
            self._forget()
        dict_array = strings.dictionary_encode()
        distinct = dict_array.dictionary.cast(pa.string())
        slots = hash_strings(distinct) % len(self._slots)
        entries = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(distinct, self._strings.take(entries)).to_numpy(
                zero_copy_only=False
            )
        )
        entries[misses] = self._slots[slots[misses]] = len(self._strings) + np.arange(
            len(misses)
        )
        self._learn(distinct.take(misses))
        return ragged.take_rows(
            *ragged.take_rows(self._ids, self._offsets, entries),
            dict_array.indices.to_numpy(),
        )


class _WordEncoder:
    """Encodes whole words with the full tokenizer pipeline."""

    def __init__(self, tokenizer: Tokenizer):
        # Words never contain a newline, so a dedicated newline token can delimit the words within a call.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._separator = tokenizer.token_to_id("\n")

    def __call__(self, words: pa.Array) -> Encoded:
        ids = _encode_joined(self._tokenizer, words, "\n")
        end_offsets = np.flatnonzero(ids == self._separator) - np.arange(len(words))
        return ids[ids != self._separator], np.append(0, end_offsets)


class _RunEncoder:
    """Encodes character runs with the model directly. Renormalising and resplitting would cost more than the model."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        space_splitter = pre_tokenizers.CharDelimiterSplit(_BYTE_LEVEL_SPACE)
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [byte_level, space_splitter]
        )
        self._last_ids = np.array(
            [
                n
                for token, n in self._tokenizer.get_vocab().items()
                if token.endswith(RUN_END)
            ]
        )

    def __call__(self, runs: pa.Array) -> Encoded:
        ids = _encode_joined(self._tokenizer, runs, " ")
        return ids, np.append(0, np.flatnonzero(np.isin(ids, self._last_ids)) + 1)


class _RunwiseEncoder:
    """Encodes words by character run, so variants that differ in case or punctuation reuse cached token ids."""

    def __init__(self, tokenizer: Tokenizer, memo_bytes: int):
        self._split = RunSplitter(tokenizer)
        self._encode_whole = _WordEncoder(tokenizer)
        self._encode_runs = _CachingEncoder(_RunEncoder(tokenizer), memo_bytes)

    def __call__(self, words: pa.Array) -> Encoded:
        runs, bounds = self._split(words)
        unsplit_indices = np.flatnonzero(np.diff(bounds) == 0)
        ids, offsets = self._encode_runs(runs)
        unsplit_ids, unsplit_offsets = self._encode_whole(words.take(unsplit_indices))
        ids, offsets = np.append(ids, unsplit_ids), np.append(
            offsets[bounds], len(ids) + unsplit_offsets[1:]
        )
        row_ids = np.arange(len(words))
        row_ids[unsplit_indices] = len(words) + np.arange(len(unsplit_indices))
        return ragged.take_rows(ids, offsets, row_ids)


class TextEncoder:
    """Encodes an array of texts into token ids and per-text offsets."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)

    def __call__(self, texts: pa.Array) -> Encoded:
        return _encode(self._tokenizer, texts.to_pylist())


class WordwiseEncoder(TextEncoder):
    """Encodes each distinct word once, which is several times faster than encoding full texts."""

    def __init__(self, definition: str, memo_bytes: int = MEMO_BYTES):
        super().__init__(definition)
        if encodes_by_runs(json.loads(definition)):
            # An evicted word is cheap to rebuild from its runs, so the run cache gets most of the memory.
            self._encode_words = _CachingEncoder(
                _RunwiseEncoder(self._tokenizer, memo_bytes * 3 // 4), memo_bytes // 4
            )
        else:
            self._encode_words = _CachingEncoder(
                _WordEncoder(self._tokenizer), memo_bytes
            )

    def __call__(self, texts: pa.Array) -> Encoded:
        words = Words(texts)
        ids, offsets = self._encode_words(words.values)
        return ids, offsets[words.offsets]


@dataclass
class _SharedEncoder:
    """Broadcast value that persists while a worker serves the job, so the worker's tasks share one encoder cache."""

    definition: str
    wordwise: bool

    @cached_property
    def encode(self) -> TextEncoder:
        return (WordwiseEncoder if self.wordwise else TextEncoder)(self.definition)


def _read_definition(path: str, wordwise: bool) -> str:
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if wordwise and not np.array_equal(
        _encode(tokenizer, [_PROBE_TEXT])[0], _encode(tokenizer, _PROBE_TEXT.split())[0]
    ):
        raise ValueError(
            f"the tokenizer in {path} doesn't ignore white space, so it can't encode word by word"
        )
    return tokenizer.to_str()


def tokenize_in_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
    wordwise: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split the result into pieces of at most `max_tokens` tokens.

    `tokenizer_path` is a `tokenizers` JSON file that only needs to exist on the driver. No special tokens are added.
    Set `wordwise` if the tokenizer splits on whitespace and discards it; this produces the same ids faster.
    An empty or null text yields a single piece containing only `end_id`.

    Returns one row per piece: `doc_id`, the `piece` index, its `start` offset in the document's tokens, its `length`,
    and the `token_ids` as little-endian unsigned 32-bit integers.
    """
    encoder = _SharedEncoder(_read_definition(tokenizer_path, wordwise), wordwise)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_encoder.value.encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_tokens)
        row_ids = ragged.lengths_to_row_ids(piece_counts)
        piece_indices = ragged.concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[row_ids] - piece_indices * max_tokens, max_tokens
        )
        return {
            "doc_id": batch["doc_id"].take(row_ids),
            "piece": piece_indices,
            "start": piece_indices * max_tokens,
            "length": lengths,
            "token_ids": ragged.to_binaries(
                np.insert(ids, offsets[1:], end_id), ragged.lengths_to_offsets(lengths)
            ),
        }

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, token_ids BINARY"
    return map_slices(
        select_keyed_texts(docs).drop("text_hash"), tokenize_batch, schema, _SLICE_BYTES
    )
