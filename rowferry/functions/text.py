"""String expressions. Values are not trimmed, case-folded or normalized unless documented."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns intended for full-string matching.
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]*"
MONEY = r"-?[0-9]{1,12}(\.[0-9]{1,2})?"
WHOLE_NUMBER = r"-?[0-9]{1,18}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern`. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def split_names(names: Column) -> Column:
    """Split a comma-separated list, dropping empty names only at the end."""
    trimmed = F.rtrim(names, F.lit(","))
    return F.when(trimmed == "", F.array()).otherwise(F.split(trimmed, ","))


def join_names(names: Column) -> Column:
    """Sort an array of names and join it with commas, skipping nulls."""
    return F.array_join(F.sort_array(names), ",")


def loose_name(name: Column) -> Column:
    """Normalize a name for typo detection by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def as_money(text: Column) -> Column:
    """Parse `text` as an exact decimal amount, or return null if it does not match `MONEY`."""
    return F.when(matches(text, MONEY), text.try_cast("decimal(14,2)"))


def as_whole_number(text: Column) -> Column:
    return F.when(matches(text, WHOLE_NUMBER), text.try_cast("bigint"))


def as_boolean(text: Column) -> Column:
    return F.when(text.isin("true", "false"), text == "true")


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8 regardless of the platform charset, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(raw_bytes.cast("string"))
