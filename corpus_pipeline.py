"""Pipeline that converts raw documents into packed training sequences.

Each stage in `STAGES` takes a SparkSession, the output of the previous stage, and the corpus directory. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.command import run_command
from rowferry.llm.decontamination import drop_contaminated
from rowferry.llm.line_templates import TemplateOptions, drop_boilerplate
from rowferry.llm.near_duplicates import drop_near_duplicates
from rowferry.llm.packing import pack
from rowferry.llm.queries import fit_languages, read_table, build_token_pieces
from rowferry.llm.storage import storing_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the `lang` column, or that have no text or no letters.

    A document's `lang` label may be null or incorrect. If no document is labeled, all documents are dropped.
    """
    return fit_languages(docs).drop_rejected(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, update `n_chars`, and drop documents that become blank.

    A template is retained in the first document that contains it and in that document's near-duplicates. Otherwise a
    large near-duplicate cluster would lose all its shared content, leaving only fragments for the next stage.
    """
    cleaned_df = drop_boilerplate(docs, TemplateOptions(keep_first=True))
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates and near-duplicates, keeping a single row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its `token_ids` and sequence position. Null text is treated as empty."""
    return pack(build_token_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


@storing_result
def _apply_stages(docs: DataFrame, count: int, sf_dir: str) -> DataFrame:
    """Run the first `count` stages and materialize the result as Parquet, then delete the previous stage's output."""
    input_df = _apply_stages(docs, count - 1, sf_dir) if count > 1 else docs
    _, stage = STAGES[count - 1]
    return stage(docs.sparkSession, input_df, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in the corpus directory `sf_dir`."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), len(STAGES), sf_dir)


if __name__ == "__main__":
    run_command([run])
