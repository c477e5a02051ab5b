"""Convert texts to flat arrays of words, word hashes or code points."""

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.kernels import ragged

# The SplitMix64 finaliser multipliers, and the odd integer nearest to 2^64 divided by the golden ratio.
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_BASE = 0x9E3779B97F4A7C15
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _BASE
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string, processing it in 8-byte blocks."""
    data, offsets = ragged.from_binaries(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix_hash(
            byte_windows[positions] & _FIRST_BYTES[np.minimum(remaining_bytes, 8)]
        )

    hashes = hash_blocks(starts, lengths) + lengths.view(np.uint64)
    multiblock_rows = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[multiblock_rows] - 1) // 8
    row_ids = np.repeat(multiblock_rows, n_extra_blocks)
    block_offsets = 8 * ragged.concat_ranges(1, n_extra_blocks)
    block_hashes = hash_blocks(
        starts[row_ids] + block_offsets, lengths[row_ids] - block_offsets
    ) + block_offsets.view(np.uint64)
    hashes[multiblock_rows] += ragged.row_sums(
        mix_hash(block_hashes), ragged.lengths_to_offsets(n_extra_blocks)
    )
    return mix_hash(hashes)


class SpanHasher:
    """Polynomial rolling hash over a sequence of hashes. Hashes any span in constant time, independent of its position."""

    def __init__(self, hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumulative_prod(
                np.full(len(hashes), base, np.uint64), include_initial=True
            )

        self._sums = np.cumulative_sum(
            hashes * compute_powers(_BASE)[:-1], include_initial=True
        )
        self._inverse_powers = compute_powers(pow(_BASE, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix_hash(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


class Words:
    """Whitespace-tokenised texts: a flat, ordered array of words (`values`) with per-text `offsets` and `counts`."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        nonblank = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        self.values, self.offsets = ragged.from_lists(
            pc.ascii_split_whitespace(nonblank)
        )
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.values)

    @cached_property
    def span_hashes(self) -> SpanHasher:
        return SpanHasher(self.hashes)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and per-text offsets of all sliding windows of `width` words within each text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ragged.concat_ranges(
            self.offsets[:-1], counts
        ), ragged.lengths_to_offsets(counts)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at `positions` with single spaces, producing one string per row defined by `offsets`."""
        return pc.binary_join(
            ragged.to_lists(self.values.take(positions), offsets),
            pa.scalar(" ", self.values.type),
        )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of `texts` as a flat array, with per-text offsets."""
    decoded = str(ragged.from_binaries(texts)[0], "utf-8")
    return np.frombuffer(
        decoded.encode("utf-32-le"), np.uint32
    ), ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())


@cache
def unicode_categories() -> np.ndarray:
    """Return the two-letter Unicode general category of every code point."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )
