"""A blocked Bloom filter (Putze et al., 2007) stored as a bounded-size DataFrame. No Python runs on the executors.

Use it to pre-filter joins whose smaller side is too large to broadcast: it drops most unmatched rows before shuffling.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each block is a row of two longs, which caps the broadcast values at 32 MiB.
# With ten million hashes in the filter, the false positive rate is about 1%.
MAX_BLOCKS = 1 << 21
# Offsets of three 6-bit hash slices, each indexing one of a block's 64 bits. The higher bits select the block.
_BIT_INDEX_SHIFTS = range(0, 18, 6)


def _bits(hash_value: Column) -> Column:
    bit_indexes = (
        F.shiftright(hash_value, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_INDEX_SHIFTS
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), index)
        for index in bit_indexes
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, hash_col: str, blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Filter `probe_df`, without shuffling it, to rows whose 64-bit hash in `hash_col` may be present in `build_df`.

    More hashes in `build_df` raise the false positive rate, but there are no false negatives. Nulls never match.
    """
    block_id = F.shiftrightunsigned(hash_col, _BIT_INDEX_SHIFTS.stop) % blocks
    mask = _bits(F.col(hash_col))
    bloom_df = build_df.groupBy(block_id.alias("_block")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (block_id == bloom_df["_block"]) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )
    return probe_df.join(F.broadcast(bloom_df), might_contain, "left_semi")
