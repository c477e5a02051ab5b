from rowferry.operators.catalog import CATALOG_SCHEMA, new_columns, new_tables
from rowferry.operators.rules import (
    validate_rules,
    get_final_rules,
    build_rule_versions,
    snapshot_rules,
)
from tests.builders import at, create_df, rule_rows, put, removal, rule
from tests.comparing import collect_sorted


def test_reports_validation_error_for_each_invalid_rule(spark):
    cases = [
        (rule("t", "dim_t", "id,name,,"), None),
        (rule("t", "dim_t", "code,id", "code"), None),
        (rule("t", "dim t", "id"), "bad_sink"),
        (rule("t", "dim_t\n", "id"), "bad_sink"),
        (rule("t", None, None), "bad_sink"),
        (rule("t", "dim_t", ","), "no_columns"),
        (rule("t", "dim_t", "id,,name"), "empty_name"),
        (rule("t", "dim_t", "id,id"), "repeated_name"),
        (rule("t", "dim_t", "name, id"), "key_not_listed"),
        (rule("t", "dim_t", "a,b", "a,b"), "key_not_listed"),
        (rule("t", "dim_t", "id", ""), "key_not_listed"),
    ]
    validated_df = validate_rules(
        create_df(spark, "route_rules", rule_rows(*(fields for fields, _ in cases)))
    )
    assert [error for _, error in collect_sorted(validated_df, "rule_no", "flaw")] == [
        error for _, error in cases
    ]


def test_snapshot_keeps_latest_rule_even_if_invalid(spark):
    rules = rule_rows(
        rule("t", "dim_t", "id"), rule("t", "dim t", "id"), rule(None, "dim_x", "id")
    )
    assert collect_sorted(
        snapshot_rules(create_df(spark, "route_rules", rules)), "rule_no", "flaw"
    ) == [(2, "bad_sink")]


def test_versions_are_ordered_by_arrival_time_then_sequence(spark):
    sku_rule = rule("sku", "dim_sku", "id")
    changes = [
        put(9, 0, sku_rule),
        put(2, 5, sku_rule, op=None),
        put(2, 5, sku_rule, op=None),
        removal(3, 5, "sku"),
        put(1, 8, sku_rule),
    ]
    versions_df = build_rule_versions(create_df(spark, "rule_changes", changes))
    assert collect_sorted(versions_df, "valid_from", "seq", "valid_to", "ended_by") == [
        (at(0), 9, at(5), "put"),
        (at(5), 2, at(5), "removal"),
        (at(8), 1, None, None),
    ]


def test_rename_keeps_old_rule_unless_evict_renamed_is_set(spark):
    old_rule = rule("old", "dim_t", "id")
    new_rule = rule("new", "dim_t", "id")
    changes_df = create_df(
        spark,
        "rule_changes",
        [
            put(1, 0, old_rule),
            put(2, 1, new_rule, before=old_rule),
            removal(3, 2, "unknown"),
        ],
    )
    assert collect_sorted(get_final_rules(changes_df), "source_table") == [
        ("new",),
        ("old",),
    ]
    assert collect_sorted(
        get_final_rules(changes_df, evict_renamed=True), "source_table"
    ) == [("new",)]


def test_first_valid_put_defines_schema_and_later_puts_only_add_columns(spark):
    catalog_df = create_df(
        spark, CATALOG_SCHEMA, [("dim_old", "id", 1, True, None, None)]
    )
    puts = [
        put(1, 0, rule("a", "dim_new", "name")),
        put(2, 1, rule("a", "dim_new", "name,id")),
        put(3, 2, rule("b", "dim_new", "code,id", "code")),
        put(4, 3, rule("c", "dim_old", "rank,id")),
    ]
    versions_df = build_rule_versions(create_df(spark, "rule_changes", puts))
    initial_columns = [
        ("dim_new", "id", 2, True, 2, None),
        ("dim_new", "name", 1, False, 2, None),
    ]
    added_columns = [
        ("dim_new", "code", 3, False, 3, None),
        ("dim_old", "rank", 2, False, 4, None),
    ]
    assert collect_sorted(new_tables(catalog_df, versions_df)) == initial_columns
    assert collect_sorted(new_columns(catalog_df, versions_df)) == sorted(
        initial_columns + added_columns
    )
