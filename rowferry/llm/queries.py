"""Queries that run each operator on the tables in a corpus folder, summarising texts and ids as digests.

The folder contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text) and
`conversations` (conv_id, turn, role, text), each stored as ``<name>.parquet``. Models are trained on four of five
document folds, and the results flag the remaining fold as `held_out`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.chat import format_turns, parse_and_digest
from rowferry.llm.decontamination import detect_contamination
from rowferry.llm.digest_index import DigestIndex
from rowferry.llm.language import LanguageIdentifier
from rowferry.llm.likelihood import SubwordModel, score_likelihood
from rowferry.llm.line_templates import strip_boilerplate
from rowferry.llm.near_duplicates import near_duplicate_groups
from rowferry.llm.packing import pack
from rowferry.llm.quality import score_quality
from rowferry.llm.repeated_passages import remove_repeated_passages
from rowferry.llm.tokenizing import tokenize_in_pieces
from rowferry.workspace import new_scratch_dir

FOLDS = 5
# Below 0.5 because dropping a good document costs more than keeping a bad one.
MIN_QUALITY = 0.3
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
TOKENIZER = "word_bpe_49k.json"
END_ID = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a row to `fold`. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fit_languages(docs: DataFrame) -> LanguageIdentifier:
    return LanguageIdentifier.fit(docs.filter(~in_fold(0)))


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` into pieces with the corpus tokenizer, adding a checksum of their token ids as `ids_crc32`."""
    pieces = tokenize_in_pieces(
        docs, _vocabulary_path(TOKENIZER, tokenizer_dir), END_ID, wordwise=True
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good, and whether it meets the `MIN_QUALITY` threshold."""
    labels = (
        read_table(spark, folder, "labels")
        .filter(~in_fold(0))
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = score_quality(read_table(spark, folder, "documents"), labels)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(0).alias("held_out"), "score", predicted, "log_odds"
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that match recurring templates from each document, and report which lines were dropped."""
    cleaned = strip_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "text", F.size("dropped_lines").alias("n_dropped"), "dropped_lines"
    )


def exact_duplicates(
    spark: SparkSession, folder: str, index_folder: str | None = None
) -> DataFrame:
    """Select the document to keep for each distinct text, updating the index in `index_folder` or a temporary one."""
    index = DigestIndex(spark, index_folder or new_scratch_dir(spark))
    results = index.add(read_table(spark, folder, "documents"))
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def likelihood_scores(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under a subword model and under a word unigram model."""
    model = SubwordModel.from_sentencepiece(
        _vocabulary_path(SUBWORD_VOCABULARY, tokenizer_dir)
    )
    scored = score_likelihood(
        read_table(spark, folder, "documents"), model, ~in_fold(1)
    )
    return scored.select("doc_id", in_fold(1).alias("held_out"), *scored.columns[1:])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document repeats from earlier documents, and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack(
        build_token_pieces(read_table(spark, folder, "documents"), tokenizer_dir).drop(
            "token_ids"
        )
    )


def formatted_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Format each turn as segments with loss flags, and report whether its conversation is well formed."""
    return format_turns(read_table(spark, folder, "conversations"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and compute digests of the result."""
    return parse_and_digest(format_turns(turns))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching item ids."""
    contamination = detect_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's most likely language, and whether the prediction is reliable."""
    docs = read_table(spark, folder, "documents")
    predictions = (
        fit_languages(docs).identify(docs).withColumnRenamed("language", "lang_pred")
    )
    return predictions.select(
        "doc_id", in_fold(0).alias("held_out"), *predictions.columns[1:]
    )


JOBS = (
    languages,
    quality_scores,
    likelihood_scores,
    exact_duplicates,
    near_duplicates,
    boilerplate_removal,
    repeated_passages,
    benchmark_contamination,
    packed_pieces,
    formatted_turns,
)
