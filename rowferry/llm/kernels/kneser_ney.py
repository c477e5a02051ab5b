"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.words import code_points, mix_hash, unicode_categories

_SPACE = ord(" ")
# Roughly the number of Unicode letters. The remaining probability mass is spread uniformly over them.
ALPHABET_SIZE = 150_000
_BLOCK_CHARACTERS = 1 << 20
# Roughly one sentence. Texts are split evenly into segments of at least this length; a shorter text is one segment.
_SEGMENT_CHARACTERS = 100


@cache
def _build_case_folding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build a lowercase lookup table and a letter mask by code point. All but letters and marks map to a space."""
    categories = unicode_categories()
    is_letter = categories.astype("S1") == b"L"
    is_mark = categories.astype("S1") == b"M"
    folded = np.where(is_letter | is_mark, np.arange(len(categories)), _SPACE).astype(
        np.uint32
    )
    upper = np.flatnonzero(categories == b"Lu")
    folded[upper] = [ord(chr(code).lower()[0]) for code in upper]
    return folded, is_letter


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column, multiplier in zip(ngrams.T, mix_hash(np.arange(ngrams.shape[1])) | 1):
        hashes += column * multiplier
    return hashes


def _distinct_rows(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and each input row's index into them."""
    encoded = pa.array(_hash_rows(ngrams)).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[inverse] = np.arange(len(ngrams))
    return ngrams[unique_indices], inverse


class _NgramLookupTable:
    """Maps distinct n-grams to values, using binary search on their hashes."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray):
        self._hashes, order = np.unique(_hash_rows(ngrams), return_index=True)
        self._values = values[order].astype(np.float32)

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        hashes = _hash_rows(ngrams)
        indices = np.minimum(
            np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
        )
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


class CharacterModel:
    """A Kneser-Ney model estimated from the `counts` of distinct highest-order n-grams. Needs at least one n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._orders: list[tuple[_NgramLookupTable, _NgramLookupTable]] = []
        while ngrams.shape[1]:
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_ids = _distinct_rows(ngrams[:, :-1])
            totals = np.bincount(context_ids, counts)
            discounted = _NgramLookupTable(
                ngrams, (counts - discount) / totals[context_ids]
            )
            backoff_weights = _NgramLookupTable(
                contexts, discount * np.bincount(context_ids) / totals
            )
            self._orders.insert(0, (discounted, backoff_weights))
            # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
            ngrams, suffix_ids = _distinct_rows(ngrams[:, 1:])
            counts = np.bincount(suffix_ids)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last code point given the preceding ones."""
        probabilities = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for length, (discounted, backoff_weights) in enumerate(self._orders, start=1):
            suffixes = ngrams[:, -length:]
            probabilities = (
                discounted.get(suffixes, 0)
                + backoff_weights.get(suffixes[:, :-1], 1) * probabilities
            )
        return probabilities


class SegmentCosts(NamedTuple):
    """The cost in `bits` per segment and model, the segment `lengths`, and each text's `offsets` into the segments."""

    bits: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def cross_entropies(self) -> np.ndarray:
        """Return bits per character, with one row per text and one column per model."""
        return (
            np.add.reduceat(self.bits, self.offsets[:-1])
            / ragged.row_sums(self.lengths, self.offsets)[:, None]
        )

    def excess(self, baseline: np.ndarray) -> np.ndarray:
        """Return each text's bits per character above `baseline`, using the model with the lowest excess per segment.

        The baseline is in bits per character, either per model or per text and model.
        """
        text_baselines = np.broadcast_to(
            baseline, (len(self.offsets) - 1, self.bits.shape[1])
        )
        excess_bits = (
            self.bits
            - np.repeat(text_baselines, np.diff(self.offsets), axis=0)
            * self.lengths[:, None]
        )
        return ragged.row_sums(excess_bits.min(axis=1), self.offsets) / ragged.row_sums(
            self.lengths, self.offsets
        )


def _in_identifier(characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the characters in ASCII alphanumeric runs that contain a digit, such as hashes and keys."""
    is_digit = (characters >= ord("0")) & (characters <= ord("9"))
    lower = characters | 32
    bounds = ragged.run_offsets(
        is_digit | (lower >= ord("a")) & (lower <= ord("z")), offsets
    )
    return np.repeat(
        ragged.reduce_rows(np.logical_or, is_digit, bounds), np.diff(bounds)
    )


class CharacterNgrams:
    """Character n-grams of length `order` over lowercased texts, with each run of non-letters collapsed to a space.

    Identifiers are not language-specific, so their letters are ignored unless the text has no other letters.
    """

    def __init__(self, texts: pa.Array, order: int):
        characters, offsets = code_points(texts)
        folded, is_letter = _build_case_folding_tables()
        letter_mask = is_letter[characters]
        ignored = _in_identifier(characters, offsets)
        self.has_letter = ragged.reduce_rows(np.logical_or, letter_mask, offsets)
        ignored &= np.repeat(
            ragged.reduce_rows(np.logical_or, letter_mask & ~ignored, offsets),
            np.diff(offsets),
        )
        symbols = folded[characters]
        symbols[ignored] = _SPACE
        follows_letter = np.append(False, symbols != _SPACE)
        follows_letter[offsets] = False
        keep_mask = (symbols != _SPACE) | follows_letter[:-1]
        self.lengths = ragged.row_sums(keep_mask, offsets)

        # Pad with spaces before each text (its initial context) and after the last. Ignore n-grams ending in padding.
        bounds = ragged.lengths_to_offsets(self.lengths)
        self._grams = sliding_window_view(
            np.insert(symbols[keep_mask], np.repeat(bounds, order), _SPACE), order
        )
        starts = bounds[:-1] + np.arange(len(texts)) * order + 1
        n_segments = np.maximum(self.lengths // _SEGMENT_CHARACTERS, 1)
        row_ids = ragged.lengths_to_row_ids(n_segments)
        segment_ids = ragged.concat_ranges(0, n_segments)
        edges = [
            starts[row_ids] + self.lengths[row_ids] * i // n_segments[row_ids]
            for i in (segment_ids, segment_ids + 1)
        ]
        self._spans = np.column_stack(edges).ravel()
        self._segment_offsets = ragged.lengths_to_offsets(n_segments)

    def _blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per block: distinct n-grams, inverse indices into them, and offsets whose odd rows are segments."""
        for start in range(0, len(self._grams), _BLOCK_CHARACTERS):
            ngrams, inverse = _distinct_rows(
                self._grams[start : start + _BLOCK_CHARACTERS]
            )
            yield ngrams, inverse, np.concatenate(
                [[0], np.clip(self._spans - start, 0, len(inverse)), [len(inverse)]]
            )

    def gram_counts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-grams (as rows of code points) and their counts per block. An n-gram may appear in several blocks."""
        for ngrams, inverse, offsets in self._blocks():
            counts = np.bincount(
                inverse[ragged.lengths_to_row_ids(np.diff(offsets)) % 2 == 1],
                minlength=len(ngrams),
            )
            yield ngrams[counts > 0], counts[counts > 0]

    def costs(self, models: Sequence[CharacterModel]) -> SegmentCosts:
        """Compute each segment's cost in bits under each model. An empty text counts as one zero-cost character."""
        bits = np.zeros((self._segment_offsets[-1], len(models)))
        for ngrams, inverse, offsets in self._blocks():
            for column, model in enumerate(models):
                bits[:, column] -= ragged.row_sums(
                    np.log2(model.probabilities(ngrams))[inverse], offsets
                )[1::2]
        return SegmentCosts(
            bits, np.maximum(np.diff(self._spans)[::2], 1), self._segment_offsets
        )
