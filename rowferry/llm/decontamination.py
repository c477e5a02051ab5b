"""Detect benchmark contamination in documents with a prefix-filtered set join. No Python runs on the executors.

Each window of a benchmark item is a set of shingles, all of which a matching document must contain. A single shingle is
therefore a sufficient prefix, and the rarest in the corpus is the most selective. Each occurrence gives a candidate
start position. Candidates outside the document bounds are dropped, and the rest are verified word by word.
The matched shingles carry all the words needed for verification, so the search never shuffles the full text.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.bloom import apply_bloom_filter
from rowferry.llm.documents import (
    KEY,
    select_keyed_texts,
    hint_shuffle_join,
    sanitize_text,
    join_document_results,
)
from rowferry.llm.storage import stored, storing_result
from rowferry.sizes import collect_bounded, is_small

WINDOW_WORDS = 10
# Long enough to keep shingle matches in the corpus rare, even for a large benchmark.
SHINGLE_WORDS = 5

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _tokenize_words(text: Column) -> Column:
    return _split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _explode_ngrams(df: DataFrame, width: int) -> DataFrame:
    """Explode the `words` array into one row per `position`, with the n-gram starting there as the array `run`.

    Each n-gram has `width` elements and is null-padded past the last word. Hashes and `array_join` skip nulls.
    """
    shifted = (F.slice("words", shift + 1, F.size("words")) for shift in range(width))
    other_cols = [name for name in df.columns if name != "words"]
    # With a plain explode, Catalyst adds a filter that splits every text a second time.
    exploded = df.select(
        *other_cols, F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "run")
    )
    return exploded.select(
        *other_cols, "position", F.array("run.*").alias("run")
    ).filter("position IS NOT NULL")


def _explode_shingles(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode the `words` array into one `shingle` hash per `position` and width in `widths`, and add `n_words`.

    The `run` column holds the space-separated words of the widest shingle at that position.
    """
    ngrams = _explode_ngrams(df.withColumn("n_words", F.size("words")), max(widths))
    words = [F.get("run", i) for i in range(max(widths))]
    hashes = [F.xxhash64(F.lit(width), *words[:width]) for width in widths]
    shingles = ngrams.withColumn(
        "shingle", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    )
    return shingles.withColumn("run", F.concat_ws(" ", *words))


def _build_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct pairs of `item_id` and space-separated `window`, with the window's `length` in words."""
    words = items.select(
        F.col("item_id").cast("string").alias("item_id"),
        _tokenize_words(sanitize_text()).alias("words"),
    )
    ngrams = _explode_ngrams(words.withColumn("n_words", F.size("words")), window_words)
    ngrams = ngrams.withColumn(
        "length", F.least("n_words", F.lit(window_words))
    ).filter("position + length <= n_words")
    return ngrams.select(
        "item_id", F.array_join("run", " ").alias("window"), "length"
    ).distinct()


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    """Return each `shingle` of each window, with its `width` and `offset`. A short window is a single shingle."""
    distinct_windows = windows.select("window", "length").distinct()
    ngrams = _explode_ngrams(
        distinct_windows.withColumn("words", F.split("window", " ")), SHINGLE_WORDS
    )
    ngrams = ngrams.withColumn("width", F.least("length", F.lit(SHINGLE_WORDS))).filter(
        "position + width <= length"
    )
    shingle = F.xxhash64("width", "run").alias("shingle")
    return ngrams.select(
        "window", "length", "width", F.col("position").alias("offset"), shingle
    )


def _with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its files are small; otherwise leave it to be shuffled."""
    return F.broadcast(df) if is_small(df) else df


def _find_shingle_matches(docs: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Return the document shingles that also appear in `window_shingles`, each with its document key."""
    widths = [
        row.width
        for row in collect_bounded(
            window_shingles.select("width").distinct(), "widths", SHINGLE_WORDS
        )
    ]
    words = select_keyed_texts(docs).select(
        *KEY, _tokenize_words(F.col("text")).alias("words")
    )
    shingles = _explode_shingles(words, widths or [SHINGLE_WORDS])
    lookup = stored(window_shingles.select("shingle").distinct())
    if is_small(lookup):
        return shingles.join(F.broadcast(lookup), "shingle", "left_semi")
    return apply_bloom_filter(shingles, lookup, "shingle").join(
        hint_shuffle_join(lookup), "shingle", "left_semi"
    )


def _reconstruct_candidate_windows(
    candidates: DataFrame, occurrences: DataFrame, window_words: int
) -> DataFrame:
    """Reconstruct the document's words as `window` for each distinct candidate (key, `start`, `length`).

    If a document contains a window, its shingles occur at consecutive positions, and each after the first adds one
    word. If there is a gap in the positions, `window` has fewer words than `length`.
    """
    ngrams = occurrences.select(*KEY, F.col("position").alias("start"), "run")
    positions = (
        ngrams.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*KEY, "start")
        .agg(
            F.split(F.max("run"), " ").alias("words"),
            F.collect_set("length").alias("lengths"),
        )
        .filter("words IS NOT NULL")
    )
    lookahead = (
        Window.partitionBy(*KEY)
        .orderBy("start")
        .rowsBetween(1, max(window_words - SHINGLE_WORDS, 1))
    )
    following = F.collect_list(
        F.struct("start", F.get("words", SHINGLE_WORDS - 1).alias("word"))
    ).over(lookahead)
    consecutive = F.filter(
        "following", lambda entry, i: entry.start == F.col("start") + i + 1
    )
    window = F.array_join(
        F.slice(F.concat("words", consecutive.word), 1, "length"), " "
    )
    spans = positions.withColumn("following", following).withColumn(
        "length", F.explode("lengths")
    )
    return spans.select(*KEY, "start", "length", window.alias("window"))


@storing_result
def find_hits(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the key, sorted `hits` (start, length) and `item_ids` of each document containing a benchmark window."""
    windows = stored(_build_windows(items, window_words))
    window_shingles = stored(_explode_window_shingles(windows))
    occurrences = stored(_find_shingle_matches(docs, window_shingles))

    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    sort_key = F.struct(
        F.zeroifnull("frequency").alias("frequency"), "shingle", "offset", "length"
    )
    rarest = (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("window")
        .agg(F.min(sort_key).alias("prefix"))
    )
    prefixes = stored(
        rarest.select("prefix.*").filter("frequency > 0").drop("frequency").distinct()
    )

    candidates = (
        occurrences.join(_with_join_hint(prefixes), "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("start >= 0 AND start + length <= n_words")
        .select(*KEY, "start", "length")
    )
    return (
        _reconstruct_candidate_windows(candidates, occurrences, window_words)
        .join(_with_join_hint(windows), ["window", "length"])
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("hits"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _count_covered_words(hits: Column) -> Column:
    """Count the words covered by at least one span. The spans must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.start + span["length"])
        return F.struct(
            end.alias("end"),
            (acc.words + end - F.greatest(acc.end, span.start)).alias("words"),
        )

    return F.aggregate(
        hits, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), merge_span
    ).words


def detect_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report which passages of the benchmark `items` (`item_id`, `text`) each document contains.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Items without words
    match nothing, duplicate items count once, and an item with a null id produces hits but is omitted from `item_ids`.

    Returns per document: `doc_id`, `n_words`, `hits` as (start, length) in words, `n_hit` (the number of words they
    cover), `item_ids` as sorted strings, and a `contaminated` flag.
    """
    word_counts = select_keyed_texts(docs).select(
        F.struct(*KEY).alias("key"), F.size(_split(F.col("text"))).alias("n_words")
    )
    matches = find_hits(docs, items, window_words).select(
        F.struct(*KEY).alias("key"), "hits", "item_ids"
    )
    return word_counts.join(hint_shuffle_join(matches), "key", "left").select(
        "key.doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("hits", F.array()).alias("hits"),
        F.zeroifnull(_count_covered_words(F.col("hits"))).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.isnotnull("hits").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` that `detect_contamination` would not flag."""
    return join_document_results(
        docs, find_hits(docs, items, window_words).select(*KEY), "left_anti"
    ).select("document.*")
