"""Pack document pieces into training sequences using bounded-space best fit (Csirik and Johnson, 2001)."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.kernels.words import mix_hash
from rowferry.llm.storage import stored
from rowferry.llm.tasks import Columns, map_groups
from rowferry.llm.tokenizing import SEQUENCE_TOKENS

OPEN_BINS = 4096
LANE_PIECES = 100_000


class BestFitPacker:
    """Online bin packer that places each item in the open bin with the least free space that still fits it.

    If a new bin would exceed the `open_bins` limit, the fullest is closed permanently. A bitmask has bit f set while
    any open bin has f units free, so both the best-fit and the fullest bin are found by a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._vacancies = open_bins
        self._bins_by_free: defaultdict[int, list[int]] = defaultdict(list)
        self._free_sizes = 0
        self._next_bin = 0

    def _take_tightest(self, min_free: int) -> tuple[int, int]:
        fit_mask = self._free_sizes >> min_free
        free = min_free + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_by_free[free].pop()
        if not self._bins_by_free[free]:
            self._free_sizes ^= 1 << free
        self._vacancies += 1
        return bin_id, free

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {size}"
            )
        if self._free_sizes >> size:
            bin_id, free = self._take_tightest(size)
        else:
            bin_id, free = self._next_bin, self._capacity
            self._next_bin += 1
        if free > size:
            if not self._vacancies:
                self._take_tightest(0)
            self._bins_by_free[free - size].append(bin_id)
            self._free_sizes |= 1 << free - size
            self._vacancies -= 1
        return bin_id, self._capacity - free


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
    lane_pieces: int = LANE_PIECES,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Only `length` is used, and a value that is null or outside 1 to `capacity` raises an error. Every row is placed,
    including duplicates, and the pieces of a sequence are contiguous from offset 0.

    Pieces are hash-partitioned into lanes of about `lane_pieces` rows, so all lanes have the same length distribution.
    Each lane is packed independently in batches of `open_bins` pieces, longest first. The packing step shuffles only
    the lengths, not the payload.
    """
    indexed = stored(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")
        )
    )
    n_lanes = indexed.count() // lane_pieces + 1

    def pack_lane(batch: pa.RecordBatch) -> Columns:
        row_ids = batch["row_id"].to_numpy()
        lengths = batch["length"].fill_null(0).to_numpy()
        hash_order = np.argsort(mix_hash(row_ids))
        order = hash_order[
            np.lexsort((-lengths[hash_order], np.arange(len(batch)) // open_bins))
        ]
        bin_ids, offsets = np.array(
            list(map(BestFitPacker(capacity, open_bins).place, lengths[order].tolist()))
        ).T
        return {
            "row_id": row_ids[order],
            "sequence_id": bin_ids * n_lanes + batch["lane"][0].as_py(),
            "offset": offsets,
        }

    with_lanes = indexed.select(
        "row_id",
        "row.length",
        F.pmod(F.xxhash64("row_id"), F.lit(n_lanes)).alias("lane"),
    )
    placements = map_groups(
        with_lanes,
        "lane",
        pack_lane,
        "row_id BIGINT, sequence_id BIGINT, offset BIGINT",
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(placements.hint("shuffle_hash"), "row_id")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `token_ids` of packed pieces per `sequence_id`, and collect their `doc_ids` and `offsets`."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    ).alias("token_ids")
    lineage_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", token_ids, *lineage_cols)
    )
