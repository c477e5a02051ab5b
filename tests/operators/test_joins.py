from pyspark.sql import functions as F

from rowferry.operators.joins import find_hot_keys, semi_join, lookup
from tests.builders import create_df, setting
from tests.comparing import largest_partition_fraction, get_query_plan, collect_sorted

# Skewed fact rows: a third share one join key, and another third have a null key.
FACTS = [(row_id, (1, None, row_id)[row_id % 3]) for row_id in range(3000)]
NAMES = {key: f"name {key}" for key in range(1, 3000, 2)}


def run_lookup(spark):
    facts_df = create_df(spark, "id INT, key INT", FACTS)
    names_df = create_df(spark, "key INT, name STRING", NAMES.items())
    return lookup(facts_df, names_df, ["key"], ["id"])


def test_small_lookup_table_is_broadcast(spark):
    joined_df = run_lookup(spark)
    assert collect_sorted(joined_df) == [
        (row_id, key, NAMES.get(key)) for row_id, key in FACTS
    ]
    assert "BroadcastHashJoin" in get_query_plan(joined_df)


def test_large_lookup_table_uses_salted_join_instead_of_broadcast(spark, as_if_large):
    joined_df = run_lookup(spark)
    assert collect_sorted(joined_df) == [
        (row_id, key, NAMES.get(key)) for row_id, key in FACTS
    ]
    assert "Broadcast" not in get_query_plan(joined_df)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert largest_partition_fraction(joined_df) < 0.25


def test_find_hot_keys_returns_only_skewed_keys(spark):
    facts_df = create_df(spark, "id INT, key INT", FACTS)
    assert (len(find_hot_keys(facts_df, ["key"])), find_hot_keys(facts_df, ["id"])) == (
        2,
        {},
    )


def test_small_lookup_table_filtered_from_large_input_is_broadcast(spark):
    names_df = (
        spark.range(10**7)
        .filter("id < 3")
        .select(F.col("id").alias("key"), F.lit("x").alias("name"))
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "BroadcastHashJoin" in get_query_plan(
            lookup(
                create_df(spark, "id INT, key INT", FACTS), names_df, ["key"], ["id"]
            )
        )


def test_semi_join_matches_duplicate_keys_once(spark):
    keys_df = create_df(spark, "key INT", [(2,), (2,), (None,), (-1,)])
    assert collect_sorted(
        semi_join(create_df(spark, "id INT, key INT", FACTS), keys_df), "id"
    ) == [(2,)]
