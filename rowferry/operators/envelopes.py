"""CDC envelopes: JSON bodies with the source table in `table` and the changed row in `data`.

Parsing dominates the cost of most jobs. Jobs that need a subset of envelopes drop most others before parsing
with `prefilter_by_keywords` or `prefilter_by_tables`. Neither drops a record that could match once parsed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.json_text import (
    TEXT,
    TEXT_MAP,
    to_json_object,
    repair_map_sql,
    number_marker,
    parse_object,
    quote_numbers,
    text_struct,
    unquote_numbers,
)
from rowferry.operators.records import rebalance_records
from rowferry.sizes import is_small
from rowferry.sources.schemas import ARRIVAL_ORDER

# Maps the envelope's string fields to their output columns.
HEADER_FIELDS = {
    "database": "source_db",
    "table": "source_table",
    "type": "change_type",
    "ts": "ts",
}

# Set this session config to ``false`` to save a pass over each body, at the cost of reformatted and rounded numbers.
EXACT_NUMBERS_SETTING = "spark.rowferry.exactNumbers"

# Matches the typical envelope prefix: unescaped string fields, one of which is the table name.
_LEADING_TABLE = (
    r'\A\{\s*+(?:"[^"\\]*+":\s*+"[^"\\]*+",\s*+){0,8}?"table":\s*+"([^"\\]*+)"'
)
_AFTER_FIRST_TABLE = """substr(body, instr(body, '"table"') + 1)"""


def prefilter_by_keywords(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Drop records whose body cannot contain any of `keywords` as a complete JSON string, without parsing.

    `keywords` must consist of ASCII letters, ``_`` and ``-``, which JSON encodes either literally or as ``\\u00..``.
    """
    body = F.col("body")
    may_match = reduce(
        or_,
        (body.contains(f'"{keyword}"') for keyword in keywords),
        body.contains("\\u00"),
    )
    return rebalance_records(records).filter(may_match)


def prefilter_by_tables(records: DataFrame, tables: DataFrame) -> DataFrame:
    """Drop records that clearly match no `source_table` in `tables`, without parsing. Ambiguous records are kept.

    The parser uses the last value of a duplicate key, so a body that may repeat `table` is also
    ambiguous. This filter is only an optimisation, so it is skipped if `tables` can't be broadcast.
    """
    if not is_small(tables):
        return records
    allowlist = tables.selectExpr("explode(array(source_table, '')) AS _wanted")
    may_repeat_table = F.contains(F.expr(_AFTER_FIRST_TABLE), F.lit('"table"')) | F.col(
        "body"
    ).contains("\\u00")
    leading_table = F.when(may_repeat_table, "").otherwise(
        F.regexp_extract("body", _LEADING_TABLE, 1)
    )
    return rebalance_records(records).join(
        F.broadcast(allowlist), leading_table == F.col("_wanted"), "left_semi"
    )


def _parse_text(
    records: DataFrame, body_col: str, object_fields: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Parse `body_col`. Each object in `object_fields` becomes a struct of its listed fields, or a map if none."""
    exprs = {column: f"_parsed.`{field}`" for field, column in HEADER_FIELDS.items()}
    field_types = dict.fromkeys(HEADER_FIELDS, TEXT)
    for name, entries in object_fields.items():
        exprs[name] = (
            f"_parsed.{name}"
            if entries
            else repair_map_sql(f"_parsed.{name}", body_col)
        )
        field_types[name] = text_struct(entries) if entries else TEXT_MAP
    return records.withColumn(
        "_parsed", parse_object(body_col, field_types)
    ).selectExpr(
        "* EXCEPT (_parsed)",
        "_parsed IS NOT NULL AS is_object",
        "_parsed.table IS NOT NULL AND _parsed.data IS NOT NULL AS is_envelope",
        *(f"{expr} AS {name}" for name, expr in exprs.items()),
    )


def _parse(
    records: DataFrame,
    object_fields: Mapping[str, Sequence[str] | None],
    exact_numbers: bool = False,
) -> DataFrame:
    records = rebalance_records(records)
    if (
        not exact_numbers
        and records.sparkSession.conf.get(EXACT_NUMBERS_SETTING, "true").lower()
        == "false"
    ):
        return _parse_text(records, "body", object_fields)
    marker = F.col("_mark")
    marked = records.withColumn("_mark", number_marker(F.col("body")))
    parsed = _parse_text(
        marked.withColumn("_quoted", quote_numbers(F.col("body"), marker)),
        "_quoted",
        object_fields,
    )
    unquoted = {
        name: unquote_numbers(F.col(name), marker) for name in HEADER_FIELDS.values()
    }
    for name, entries in object_fields.items():
        if entries:
            fields = (
                unquote_numbers(F.col(name)[entry], marker).alias(entry)
                for entry in entries
            )
            unquoted[name] = F.when(F.isnotnull(name), F.struct(*fields))
        else:
            unquoted[name] = F.transform_values(
                name, lambda _, value: unquote_numbers(value, marker)
            )
    unquoted_if_marked = {
        name: F.nvl2(marker, value, name) for name, value in unquoted.items()
    }
    return parsed.withColumns(unquoted_if_marked).drop("_mark", "_quoted")


def parse_bodies(
    records: DataFrame, with_old: bool = False, exact_numbers: bool = False
) -> DataFrame:
    """Parse each `body` once, keeping all records and columns. Redeliveries may be merged; see `rebalance_records`.

    Adds the string columns `source_db`, `source_table`, `change_type` and `ts`, the string map `data`
    and, if `with_old` is set, `old`. Missing or wrongly typed fields are null. `is_object` indicates
    whether the body is a JSON object, and `is_envelope` whether it also has a table and a payload.

    Numbers are preserved verbatim, whereas Spark's parser would turn 1.10 into 1.1 and round long decimals.
    `exact_numbers` enforces this even if the session disables `EXACT_NUMBERS_SETTING`.
    """
    return _parse(
        records, dict.fromkeys(["data", "old"] if with_old else ["data"]), exact_numbers
    )


def parse_headers(records: DataFrame, entries: Sequence[str] = ()) -> DataFrame:
    """Like `parse_bodies`, but skip the payload except for the `data` fields listed in `entries`."""
    return _parse(records, {"data": entries or ["_unused"]})


def to_change_table(records: DataFrame) -> DataFrame:
    """Return the rows whose body is a JSON object, with the original envelope field names and a processing time."""
    headers = (f"{column} AS `{field}`" for field, column in HEADER_FIELDS.items())
    parsed = parse_bodies(records, with_old=True).filter("is_object")
    return parsed.selectExpr(
        *ARRIVAL_ORDER, *headers, "data", "old", "current_timestamp() AS proc_time"
    )


def envelope_error_reason() -> Column:
    """Return the reason a parsed record with a body is not a valid envelope, or null if it is valid."""
    return F.expr(r"""
        CASE WHEN NOT is_object THEN if(btrim(body, ' \t\r\n') = '', 'blank', 'malformed')
             WHEN source_table IS NULL THEN 'no_table'
             WHEN data IS NULL THEN 'no_data' END
    """)


def to_envelopes(df: DataFrame, table: str, change_type: str = "insert") -> DataFrame:
    """Serialise each row as a single-line JSON envelope in the `body` column."""
    body = to_json_object(
        F.lit(table).alias("table"),
        F.lit(change_type).alias("type"),
        F.struct("*").alias("data"),
    )
    return df.select(body.alias("body"))
