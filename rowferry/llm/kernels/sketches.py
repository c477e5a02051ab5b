"""Shingle sets and their parity sketches.

A sketch is an array of cells. Each shingle of a set is XORed into the cell selected by its hash. Shared shingles cancel
out, so the Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
This holds both for 1-bit cells, which give a compact sketch for pairwise comparison, and for 64-bit cells, which are
selective enough to use as join keys.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.words import Words, mix_hash

# Length of a sketch with 1-bit cells, in longs.
SKETCH_LONGS = 16
# Prevents all shingles of a tiny set from hashing to the same cell.
_MIN_CELLS = 64


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate threshold: a Jaccard similarity of at least `percent` over shingles of `shingle_words` words."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(f"out of range: {self}")


class Signatures(NamedTuple):
    """Cell hashes used as join keys. A set has one *entry* for each size band in which it may have a match."""

    # Per entry: the set index, the band, and the minimum number of signatures that a match must share.
    rows: np.ndarray
    bands: np.ndarray
    needed: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their offsets. A short text is a single shingle."""
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths, words.counts - widths + 1, 0)
    hashes = words.span_hashes(
        ragged.concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    shingles, _, offsets = ragged.distinct(hashes, ragged.lengths_to_offsets(counts))
    return shingles, offsets


def bit_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build sketches with 1-bit cells, packed into `SKETCH_LONGS` longs per set."""
    width = SKETCH_LONGS * 64
    n_sets = len(offsets) - 1
    cells = ragged.lengths_to_row_ids(np.diff(offsets)) * width + (
        shingles % width
    ).astype(np.int64)
    sketches = np.zeros(n_sets * SKETCH_LONGS, np.int64)
    np.bitwise_xor.at(sketches, cells >> 6, 1 << (cells & 63))
    return sketches


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, percent: int, spare: float
) -> Signatures:
    """Hash the non-empty 64-bit cells of each set, in each of its size bands.

    Band b covers sizes up to 2^b, and a pair is joined in the band of its smaller set. A band's sketches have `spare`
    times as many cells as similar sets can differ in, so by the pigeonhole principle similar sets share a cell.
    The rare set with too few non-empty cells to guarantee this gets a fallback signature for the band itself.
    """
    sizes = np.diff(offsets)
    primary_bands = np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
    lower_band_max = (1 << primary_bands) // 2
    non_empty_rows = np.flatnonzero(sizes)
    lower_band_rows = np.flatnonzero(
        (sizes > 0) & (100 * lower_band_max >= percent * sizes)
    )
    rows = np.concatenate([non_empty_rows, lower_band_rows])
    bands = np.concatenate(
        [primary_bands[non_empty_rows], primary_bands[lower_band_rows] - 1]
    )
    max_match_sizes = np.concatenate(
        [sizes[non_empty_rows] * 100 // percent, lower_band_max[lower_band_rows]]
    )
    max_diffs = (sizes[rows] + max_match_sizes) * (100 - percent) // (100 + percent)

    widths = np.maximum(
        spare * ((1 << bands) * (100 - percent) // percent + 1), _MIN_CELLS
    ).astype(np.uint64)
    entry_shingles = shingles[ragged.concat_ranges(offsets[rows], sizes[rows])]
    cells = (entry_shingles >> 32) * np.repeat(widths, sizes[rows]) >> 32
    cell_offsets, entry_offsets = ragged.find_runs(
        cells, ragged.lengths_to_offsets(sizes[rows])
    )
    counts = np.diff(entry_offsets)
    cell_keys = np.repeat(mix_hash(bands), counts) + cells[cell_offsets[:-1]]
    values = mix_hash(
        ragged.reduce_rows(np.bitwise_xor, entry_shingles, cell_offsets)
        + mix_hash(cell_keys)
    )

    needs_fallback = counts <= max_diffs
    values = np.insert(
        values, entry_offsets[1:][needs_fallback], mix_hash(bands[needs_fallback])
    )
    return Signatures(
        rows,
        bands,
        np.maximum(counts - max_diffs, 1),
        values,
        ragged.lengths_to_offsets(counts + needs_fallback),
    )
