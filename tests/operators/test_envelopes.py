import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.operators.envelopes import (
    EXACT_NUMBERS_SETTING,
    envelope_error_reason,
    prefilter_by_keywords,
    prefilter_by_tables,
    parse_bodies,
    parse_headers,
    to_envelopes,
)
from tests.builders import envelope, create_df, record, setting
from tests.comparing import collect_sorted
from tests.models import read_envelope

# Synthetic corrupt message bodies, mapped to the expected error reason (None if accepted).
DEFECTS = {
    "": "blank",
    " \t\r\n": "blank",
    "null": "malformed",
    '"text"': "malformed",
    '[{"table":"t","data":{}}]': "malformed",
    '{"table":"t","data":{"id":1}': "malformed",
    '{"table":"t","data":{"id":tru},"ts":1}': "malformed",
    '{"table":"t","data":{"id":01}}': "malformed",
    "{}": "no_table",
    '{"TABLE":"t","data":{}}': "no_table",
    '{"table":null,"data":{}}': "no_table",
    '{"table":"t"}': "no_data",
    '{"data":"{}","table":"t"}': "no_data",
    '{"data":[{}],"table":"t"}': "no_data",
    '{"table":"t","data":{},"old":5}': None,
    ' {"data": {"id": 1},\n "table": 7} ': None,
}

EDGE_CASE_TEXT = st.text(st.sampled_from('ab01.e-"\\/,:{}[] \né木🙂'), max_size=8)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=3),
    max_leaves=6,
)


def create_feed_df(spark, bodies):
    return create_df(
        spark,
        "change_feed",
        [record(offset, body) for offset, body in enumerate(bodies)],
    )


def collect_payloads(parsed_df) -> list[dict]:
    return [dict(data) for _, data in collect_sorted(parsed_df, "log_offset", "data")]


@pytest.mark.parametrize("exact_numbers", ["false", "true"])
@pytest.mark.parametrize("parse", [parse_bodies, parse_headers])
def test_reports_error_reason_for_each_invalid_envelope(spark, parse, exact_numbers):
    with setting(spark, EXACT_NUMBERS_SETTING, exact_numbers):
        assert (
            dict(
                collect_sorted(
                    parse(create_feed_df(spark, DEFECTS)).select(
                        "body", envelope_error_reason()
                    )
                )
            )
            == DEFECTS
        )


def test_parses_values_as_strings(spark):
    body = '{"table":"t","data":{"a":null,"b":"","c":true,"d":9223372036854775807,"e":{"k": [1, "\\u00e9🙂"]}}}'
    expected = {
        "a": None,
        "b": "",
        "c": "true",
        "d": "9223372036854775807",
        "e": '{"k":[1,"é🙂"]}',
    }
    assert collect_payloads(parse_bodies(create_feed_df(spark, [body]))) == [expected]


def test_preserves_literal_unicode_escape_sequences(spark):
    data = {"text": "".join(rf"\u{surrogate}" for surrogate in ("D83D", "DE42"))}
    assert collect_payloads(
        parse_bodies(create_feed_df(spark, [envelope("t", data)]))
    ) == [data]


def test_duplicate_json_key_keeps_last_value(spark):
    parsed_df = parse_bodies(
        create_feed_df(spark, ['{"table":"t","data":{"a":1,"b":2,"a":null}}'])
    )
    assert collect_sorted(parsed_df, "size(data)", "data['a']", "data['b']") == [
        (2, None, "2")
    ]


def test_preserves_number_formatting(spark):
    body = '{"table":"t","ts":1.50,"data":{"a":1.10,"b":1e3,"c":-0,"d":[0.10 ,{"e":2E+2}],"f":"1.10, 2"}}'
    assert collect_sorted(
        parse_headers(create_feed_df(spark, [body]), ["a", "z"]), "ts", "data.*"
    ) == [("1.50", "1.10", None)]
    parsed_df = parse_bodies(create_feed_df(spark, [body]))
    assert collect_payloads(parsed_df) == [
        {"a": "1.10", "b": "1e3", "c": "-0", "d": '[0.10,{"e":2E+2}]', "f": "1.10, 2"}
    ]
    assert collect_sorted(parsed_df, "ts", "body") == [("1.50", body)]


def test_exact_numbers_preserves_single_numeric_literal_in_any_position(spark):
    values = ["-0", " 1.0", "\n2E1", "[1.10]", "[7,\t-3e0]", '{"k":0.50}', "9" * 30]
    bodies = [f'{{"table":"t","data":{{"a":{value}}}}}' for value in values]
    assert collect_payloads(
        parse_bodies(create_feed_df(spark, bodies), exact_numbers=True)
    ) == [read_envelope(b)[1] for b in bodies]


@pytest.mark.parametrize("exact_numbers", ["false", "true"])
def test_long_values_are_not_truncated(spark, exact_numbers):
    data = {"text": 'say "1", \\' * 100_000, "list": [*range(20_000), 0.5]}
    with setting(spark, EXACT_NUMBERS_SETTING, exact_numbers):
        (payload,) = collect_payloads(
            parse_bodies(create_feed_df(spark, [envelope("t", data)]))
        )
    assert (payload["text"], json.loads(payload["list"])) == tuple(data.values())


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(EDGE_CASE_TEXT, JSON_VALUES, max_size=4),
        min_size=15,
        max_size=15,
    ),
    st.booleans(),
)
def test_parsed_payloads_match_python_reference(spark, payloads, ensure_ascii):
    bodies = [
        json.dumps({"table": "t", "data": data}, ensure_ascii=ensure_ascii)
        for data in payloads
    ]
    assert collect_payloads(
        parse_bodies(create_feed_df(spark, bodies), exact_numbers=True)
    ) == [read_envelope(b)[1] for b in bodies]


def test_prefilters_keep_all_matching_envelopes(spark):
    matching_bodies = [
        envelope("sku", {}),
        '{"table":"\\u0073ku","data":{}}',
        '{"data":{"table":"other"},"table":"sku"}',
        '{"table":"other","table":"sku","data":{}}',
        '{"table":"other","data":{},"t\\u0061ble":"sku"}',
        '{"note":"\\"table\\":\\"other\\"","table":"sku","data":{}}',
    ]
    feed_df = create_feed_df(spark, [*matching_bodies, envelope("other", {})])
    parsed_df = parse_bodies(
        prefilter_by_tables(
            feed_df, create_df(spark, "source_table STRING", [("sku",), ("sku",)])
        )
    )
    assert collect_sorted(parsed_df, "log_offset", "source_table") == [
        (offset, "sku") for offset in range(len(matching_bodies))
    ]
    assert prefilter_by_keywords(feed_df, ["sku"]).count() == len(matching_bodies)


def test_rows_round_trip_through_envelopes(spark):
    source_df = create_df(
        spark, "id BIGINT, name STRING, note STRING", [(7, ' "a"\n木\\ ', None)]
    )
    ((body, table, data),) = collect_sorted(
        parse_bodies(to_envelopes(source_df, "brand")), "body", "source_table", "data"
    )
    assert "\n" not in body
    assert (table, dict(data)) == (
        "brand",
        {"id": "7", "name": ' "a"\n木\\ ', "note": None},
    )
