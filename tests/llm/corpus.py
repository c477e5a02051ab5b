"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash document found_doc_id row row_id key digest count score label words start length node root first "
    "line lines spans dropped_lines prediction trains statistics sequence_id offset window shingle"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_words(seed: object, num_words: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random alphabetic words. The output is deterministic for a given `seed`."""
    word_ids = random.Random(str(seed)).choices(range(vocabulary), k=num_words)
    return [
        "".join(chr(ord("a") + int(digit)) for digit in str(word_id))
        for word_id in word_ids
    ]


def random_text(seed: object, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def synthetic_language_text(syllables: str, seed: object, num_words: int) -> str:
    """Generate text in a synthetic language built from the space-separated `syllables`."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def statement(name: str) -> str:
    return files("rowferry.llm").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort `rows` in the same order as `collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
