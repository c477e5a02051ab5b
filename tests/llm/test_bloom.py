import pytest

from rowferry.llm.bloom import MAX_BLOCKS, apply_bloom_filter
from tests.builders import create_df
from tests.comparing import collect_sorted

WANTED, OTHERS = 5000, 50_000


def hashes(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "xxhash64(id) AS hash")


@pytest.mark.parametrize(
    "blocks, most_others",
    [(MAX_BLOCKS, 0), (1024, OTHERS // 50), (1, OTHERS)],
    ids=["roomy", "loaded", "full"],
)
def test_no_false_negatives_at_any_load_factor(spark, blocks, most_others):
    filtered_df = apply_bloom_filter(
        hashes(spark, WANTED + OTHERS), hashes(spark, WANTED), "hash", blocks
    )
    ((true_positives, false_positives),) = collect_sorted(
        filtered_df, f"count_if(id < {WANTED})", f"count_if(id >= {WANTED})"
    )
    assert true_positives == WANTED
    assert false_positives <= most_others


def test_handles_nulls_duplicates_conflicting_columns_and_empty_filter(spark):
    df = create_df(
        spark,
        "hash BIGINT, _block INT, _bits INT",
        [(None, 1, 2), (-7, 3, 4), (-7, 3, 4), (8, 5, 6)],
    )
    keys_df = create_df(spark, "hash BIGINT", [(None,), (-7,), (-7,)])
    assert collect_sorted(apply_bloom_filter(df, keys_df, "hash")) == [(-7, 3, 4)] * 2
    assert collect_sorted(apply_bloom_filter(df, keys_df.limit(0), "hash")) == []
