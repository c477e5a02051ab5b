"""Expressions for parsing JSON objects into string values and serializing them back to JSON."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT = "STRING"
TEXT_MAP = "MAP<STRING, STRING>"

_READ_OPTIONS = """
    map('columnNameOfCorruptRecord', '_misfit', 'allowSingleQuotes', 'false', 'allowUnquotedControlChars', 'true',
        'maxStringLen', '2147483647')
"""

# JSON token patterns. Possessive quantifiers keep matching linear-time for values of any length.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})(?=\s*[,}}\]])'
# Matches every number that the parser could reformat, with some false positives.
_REFORMATTABLE_NUMBER = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"

# A surrogate pair that is double-escaped inside a JSON string.
_ESCAPED_SURROGATE_PAIR = r"\\(\\uD[89AB][0-9A-F]{2})\\(\\uD[C-F][0-9A-F]{2})"
# JSON encodings of a literal backslash followed by "uD", which could be mistaken for a surrogate escape.
_AMBIGUOUS_SURROGATE_ESCAPE = r"\\\\uD|\\u00(5[cC]|75|44)"


def text_struct(field_names: Sequence[str]) -> str:
    """Return the DDL struct type for reading only `field_names` from a JSON object, as strings."""
    return f"STRUCT<{', '.join(f'`{name}` {TEXT}' for name in field_names)}>"


def parse_object(column: str, fields: Mapping[str, str]) -> Column:
    """Parse a string column into a struct of `fields` (name to type), or null if it is not one complete JSON object.

    A field with a type mismatch becomes null without affecting the others. `from_json` marks both
    type mismatches and truncated JSON as corrupt, so only those records are validated a second time.

    The result is a generator that yields one row per input row: select it with an alias before
    accessing its fields. This prevents the optimizer from inlining the parse into downstream filters.
    """
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    return F.expr(f"""
        explode_outer(filter(
            array(from_json(`{column}`, '{schema}, _misfit STRING', {_READ_OPTIONS})),
            parsed -> parsed IS NOT NULL AND (parsed._misfit IS NULL OR json_object_keys(`{column}`) IS NOT NULL)))
    """)


def repair_map_sql(map_expr: str, json_col: str) -> str:
    """Build SQL that fixes two `from_json` quirks in the string map `map_expr`, parsed from column `json_col`.

    `from_json` retains duplicate keys, whereas only the last value should be kept. It also escapes
    emoji and other non-BMP characters in nested values. Both cases are rare, so only affected maps
    are rebuilt.
    """
    deduplicated_map_sql = f"""
        map_from_entries(filter(
            map_entries({map_expr}),
            (entry, i) -> NOT array_contains(slice(map_keys({map_expr}), i + 2, size({map_expr})), entry.key)))
    """
    return rf"""
        CASE WHEN contains(array_join(map_values({map_expr}), ''), r'\uD') AND `{json_col}` NOT RLIKE r'{_AMBIGUOUS_SURROGATE_ESCAPE}'
             THEN from_json(regexp_replace(to_json({deduplicated_map_sql}), r'{_ESCAPED_SURROGATE_PAIR}', '$1$2'), '{TEXT_MAP}')
             WHEN size(array_distinct(map_keys({map_expr}))) < size({map_expr})
             THEN {deduplicated_map_sql}
             ELSE {map_expr} END
    """


def number_marker(text: Column) -> Column:
    """Return a marker for `quote_numbers`, or null if none is needed. Uses a hash to avoid collisions with `text`."""
    return F.when(text.rlike(_REFORMATTABLE_NUMBER), F.concat(F.lit("n"), F.md5(text)))


def quote_numbers(text: Column, marker: Column) -> Column:
    """Convert each number in JSON `text` to a marker-delimited string so that parsing preserves its formatting.

    Invalid JSON stays invalid. If `marker` is null, the text is returned unchanged.
    """
    replacement = F.concat(F.lit('$1"'), marker, F.lit("$2"), marker, F.lit('"'))
    return F.coalesce(F.regexp_replace(text, F.lit(_NEXT_NUMBER), replacement), text)


def unquote_numbers(value: Column, marker: Column) -> Column:
    """Undo `quote_numbers` on a parsed value, which may be a single number or nested JSON."""
    quote = F.lit('"')
    return F.replace(
        F.replace(F.replace(value, F.concat(quote, marker)), F.concat(marker, quote)),
        marker,
    )


def to_sorted_json(entries: Column) -> Column:
    """Serialize an array of (key, value) structs to compact JSON with sorted keys."""
    return F.to_json(F.map_from_entries(F.sort_array(entries)))


def to_json_object(*columns: str | Column) -> Column:
    """Serialize `columns` to compact JSON, including null fields, with timestamps in UTC."""
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
