import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.operators.cells import UpsertPolicy
from rowferry.operators.routing import writes
from rowferry.operators.rules import snapshot_rules
from rowferry.sinks.store import DimensionStore
from tests.builders import DAY, at, envelope, create_df, rule_rows, record, rule
from tests.comparing import collect_sorted, collect_cell_values

STORED_CELLS = [
    ("dim_t", "1", "a", "stored", at(DAY)),
    ("dim_t", "1", "legacy", "", at(0)),
]

PAYLOADS = st.fixed_dictionaries(
    {"id": st.sampled_from("123")},
    optional=dict.fromkeys("ab", st.sampled_from(["x", "y", "", None])),
)
# Each change is a tuple of (payload, change type, IDs of the batches that deliver it).
CHANGES = st.tuples(
    PAYLOADS,
    st.sampled_from(["update", "update", "delete"]),
    st.sets(st.integers(0, 2), min_size=1),
)


def upsert(
    store, bodies_by_offset: dict[int, str], policy: UpsertPolicy = UpsertPolicy()
):
    feed_df = create_df(
        store.spark,
        "change_feed",
        [record(offset, body) for offset, body in bodies_by_offset.items()],
    )
    rules_df = snapshot_rules(
        create_df(store.spark, "route_rules", rule_rows(rule("t", "dim_t", "id,a,b")))
    )
    return store.upsert(writes(feed_df, rules_df), policy=policy)


@pytest.fixture
def store(spark, output) -> DimensionStore:
    seeded_store = DimensionStore(spark, output)
    seeded_store.seed(create_df(spark, "dim_store", STORED_CELLS))
    return seeded_store


@pytest.mark.parametrize("apply_deletes", [False, True])
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(changes=st.lists(CHANGES, min_size=20, max_size=20))
def test_upserts_match_sequential_writes_regardless_of_batching(
    spark, tmp_path_factory, apply_deletes, changes
):
    expected = {cell[:3]: cell[3] for cell in STORED_CELLS}
    for payload, change_type, _ in changes:
        if apply_deletes and change_type == "delete":
            expected = {
                cell: value
                for cell, value in expected.items()
                if cell[1] != payload["id"]
            }
        else:
            expected |= {
                ("dim_t", payload["id"], name): value or None
                for name, value in payload.items()
            }

    store = DimensionStore(spark, str(tmp_path_factory.mktemp("store")))
    store.seed(create_df(spark, "dim_store", STORED_CELLS))
    for batch_id in range(3):
        bodies = {
            n: envelope("t", data, op)
            for n, (data, op, batch_ids) in enumerate(changes)
            if batch_id in batch_ids
        }
        upsert(store, bodies, UpsertPolicy(apply_deletes=apply_deletes))
    assert collect_cell_values(store.cells()) == expected


def test_event_time_upsert_applies_late_write_only_to_columns_without_newer_values(
    store,
):
    policy = UpsertPolicy(by_event_time=True)
    upsert(store, {1: envelope("t", {"id": 1, "a": "newer"}, ts=200)}, policy)
    upsert(
        store, {2: envelope("t", {"id": 1, "a": "older", "b": "older"}, ts=100)}, policy
    )
    assert collect_sorted(store.table("dim_t"), "a", "b") == [("newer", "older")]


def test_store_is_seeded_once_and_retains_earlier_versions(spark, store):
    upsert(store, {1: envelope("t", {"id": 1, "a": None})})
    store.seed(create_df(spark, "dim_store", STORED_CELLS))
    assert collect_sorted(store.table("dim_t"), "_pk", "a", "legacy") == [
        ("1", None, "")
    ]
    assert collect_sorted(store.table("dim_t", version=0), "_pk", "a", "legacy") == [
        ("1", "stored", "")
    ]
    with pytest.raises(LookupError, match="dim_other"):
        store.table("dim_other")


def test_touched_cells_returns_latest_values_after_late_batch(store):
    upsert(
        store, {5: envelope("t", {"id": 1, "a": "newer"}), 6: envelope("t", {"id": 2})}
    )
    late_commit = upsert(
        store, {3: envelope("t", {"id": 1, "a": "older", "b": "older"})}
    )
    touched_cells = collect_sorted(store.touched_cells(late_commit), "pk", "col", "val")
    assert touched_cells == [("1", "a", "newer"), ("1", "b", "older"), ("1", "id", "1")]
