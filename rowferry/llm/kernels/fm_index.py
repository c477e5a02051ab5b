"""An FM-index over many short sequences, with search vectorised across queries.

The Burrows-Wheeler transform and the document array are wavelet trees in the level-wise layout of Claude and Navarro
("The wavelet matrix", 2012). Neither the text nor the suffix array is stored. Matching statistics follow Ohlebusch, Gog
and Kuegel (2010): extend a match by backward search, and on a mismatch fall back to its parent interval.
"""

import numpy as np

from rowferry.llm.kernels import ragged


class WaveletTree:
    """Stores a sequence of integers below `bound` as one bit vector with rank samples per bit level."""

    def __init__(self, values: np.ndarray, bound: int):
        self._levels = []
        for shift in reversed(range((bound - 1).bit_length())):
            bits = (values >> shift & 1).astype(bool)
            # Each block packs 32 bits of the vector in its lower half and the count of preceding ones in the upper.
            blocks = (
                np.packbits(np.pad(bits, (0, 32 - len(bits) % 32)), bitorder="little")
                .view("<u4")
                .astype(np.int64)
            )
            blocks |= ragged.lengths_to_offsets(np.bitwise_count(blocks))[:-1] << 32
            self._levels.append((shift, blocks, len(bits) - np.count_nonzero(bits)))
            values = values[np.argsort(bits, kind="stable")]

    @staticmethod
    def _ones_before(blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        block = blocks[positions >> 5]
        return (block >> 32) + np.bitwise_count(block & (1 << (positions & 31)) - 1)

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (its occurrences before the given position) plus a constant offset per value."""
        for shift, blocks, zeros in self._levels:
            ones = self._ones_before(blocks, positions)
            positions = np.where(values >> shift & 1, zeros + ones, positions - ones)
        return positions

    def smallest(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty interval. The two rows of `intervals` hold the starts and ends."""
        minima = np.zeros(intervals.shape[1], np.int64)
        for _, blocks, zeros in self._levels:
            ones = self._ones_before(blocks, intervals)
            all_ones = ones[1] - ones[0] == intervals[1] - intervals[0]
            intervals = np.where(all_ones, zeros + ones, intervals - ones)
            minima = minima << 1 | all_ones
        return minima


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and longest common prefix (LCP) arrays by prefix doubling. The last symbol must be unique."""
    size, ranks = len(text), [text.astype(np.int32)]
    while True:
        prefix_length = 1 << len(ranks) - 1
        keys = ranks[-1].astype(np.int64) << 32
        keys[: size - prefix_length] += ranks[-1][prefix_length:]
        suffixes = np.argsort(keys)
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffixes] = ragged.lengths_to_offsets(np.diff(keys[suffixes]) != 0)
        if ranks[-1][suffixes[-1]] == size - 1:
            break
    lcp = np.zeros(size - 1, np.int64)
    for level in reversed(range(len(ranks) - 1)):
        lcp += (
            ranks[level][suffixes[:-1] + lcp] == ranks[level][suffixes[1:] + lcp]
        ) * (1 << level)
    return suffixes, lcp


def _find_nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Find each interior position's nearest smaller value in direction `step`, by index. Both ends must be minima."""
    nearest = np.arange(len(values), dtype=np.int32) + step
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FmIndex:
    """Indexes one or more rows of `symbols` below `alphabet_size`. Each row has a small integer document id."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        alphabet_size: int,
    ):
        # Each row ends in a unique separator that sorts before all symbols. All separators map to 0 in the BWT.
        n_rows = len(doc_ids)
        text = np.insert(symbols + n_rows, offsets[1:], np.arange(n_rows))
        suffixes, lcp = _sort_suffixes(text)
        bwt = np.maximum(text[suffixes - 1] - n_rows + 1, 0)

        self._size = len(text)
        self._transform = WaveletTree(bwt, alphabet_size + 1)
        self._owners = WaveletTree(
            np.repeat(doc_ids, np.diff(offsets) + 1)[suffixes], int(doc_ids.max()) + 1
        )
        alphabet = np.arange(alphabet_size + 1)
        first_rows = ragged.lengths_to_offsets(
            np.bincount(bwt, minlength=len(alphabet))
        )[:-1]
        self._shifts = first_rows - self._transform.descend(
            alphabet, np.zeros_like(alphabet)
        )
        self._common = np.pad(lcp, 1, constant_values=-1).astype(
            np.min_scalar_type(-lcp.max(initial=0) - 1)
        )
        self._parents = np.stack(
            [_find_nearest_smaller(self._common, step) for step in (-1, 1)]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_id_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query row.

        A query only matches documents whose id is below its entry in `doc_id_limits`.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        queries = np.flatnonzero(np.diff(offsets))
        positions, lengths = offsets[queries + 1] - 1, np.zeros(len(queries), np.int64)
        intervals = np.repeat([[0], [self._size]], len(queries), axis=1)
        while len(queries):
            bwt_symbols = symbols[positions] + 1
            extended = self._shifts[bwt_symbols] + self._transform.descend(
                bwt_symbols, intervals
            )
            can_extend = extended[0] < extended[1]
            # Only recheck intervals that shrank; the others still contain an occurrence below the document id limit.
            narrowed = np.flatnonzero(
                can_extend & (extended[1] - extended[0] < intervals[1] - intervals[0])
            )
            can_extend[narrowed] = (
                self._owners.smallest(extended[:, narrowed])
                < doc_id_limits[queries[narrowed]]
            )

            retry_mask = ~can_extend & (lengths > 0)
            bounds = np.where(
                self._common[intervals[0]] >= self._common[intervals[1]], *intervals
            )[retry_mask]
            intervals, lengths = (
                np.where(can_extend, extended, intervals),
                lengths + can_extend,
            )
            intervals[:, retry_mask], lengths[retry_mask] = (
                self._parents[:, bounds],
                self._common[bounds],
            )

            match_lengths[positions] = lengths
            positions -= ~retry_mask
            active = positions >= offsets[queries]
            queries, positions, lengths, intervals = (
                x[..., active] for x in (queries, positions, lengths, intervals)
            )
        return match_lengths
