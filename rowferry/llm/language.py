"""Language identification: assign each text the language whose character model gives the lowest cross-entropy.

A text in an unknown language still has a best-scoring model. To reject it, its excess cross-entropy over the baseline
is converted to a probability with Platt scaling. The excess uses the best model for each segment, so a text that mixes
known languages isn't mistaken for an unknown language. Calibration uses held-out texts: scoring them with all models
gives positive examples, and scoring them without their own language's model simulates an unknown language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.llm.documents import repartition_if_small, sanitize_text
from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.kneser_ney import CharacterModel, CharacterNgrams
from rowferry.llm.storage import stored
from rowferry.llm.tasks import Columns, map_partitions, map_slices, make_text_udf
from rowferry.sizes import collect_bounded
from rowferry.workspace import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_CALIBRATION_STRIDE = 5
# Assumed extra bits per character for an unknown language, used when there is only one model and none to compare with.
_ASSUMED_FOREIGN_BITS = 3.0
_PREDICTION_SCHEMA = (
    "language STRING, score DOUBLE, cross_entropy DOUBLE, rejected BOOLEAN"
)


def _sample_by_language(examples: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct whole texts by hash until each language fills its share of `sample_bytes`, ranked by `number`."""
    texts = examples.select("lang", sanitize_text().alias("text")).filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    hashed_texts = texts.withColumns(
        {"lot": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    hashes = stored(hashed_texts.select("lang", "lot", "size").distinct())
    sizes = stored(
        hashes.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("lot").alias("first_lot")
        )
    )
    quota = sample_bytes / max(
        len(collect_bounded(sizes, "languages", MAX_LANGUAGES)), 1
    )

    # Downsample to about twice the quota first, so that the window sorts a bounded number of rows.
    is_candidate = (
        F.col("lot") / 2.0**64 + 0.5 < 2 * quota / F.col("total")
    ) | F.expr("lot = first_lot")
    window = Window.partitionBy("lang").orderBy("lot")
    window_cols = {
        "number": F.row_number().over(window),
        "before": F.sum("size").over(window) - F.col("size"),
    }
    sampled = (
        hashes.join(F.broadcast(sizes), "lang")
        .filter(is_candidate)
        .withColumns(window_cols)
        .filter(F.col("before") < quota)
    )
    sampled = F.broadcast(sampled.select("lang", "lot", "number"))
    return (
        hashed_texts.join(sampled, ["lang", "lot"])
        .select("lang", "number", "text")
        .distinct()
    )


def _train(sample: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Train a character model per language. The driver collects at most one n-gram per character in the sample."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for language in batch["lang"].unique():
                char_ngrams = CharacterNgrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                )
                for ngrams, counts in char_ngrams.gram_counts():
                    packed = ragged.to_binaries(
                        ngrams.ravel(), np.arange(len(ngrams) + 1) * order
                    )
                    yield {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": packed,
                        "count": counts,
                    }

    partial_counts = map_partitions(
        repartition_if_small(sample),
        count_ngrams,
        "lang STRING, gram BINARY, count BIGINT",
    )
    totals = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    models = {}
    for language in sorted(totals["lang"].unique().to_pylist()):
        ngram_counts = totals.filter(pc.equal(totals["lang"], language))
        ngrams = ragged.from_binaries(ngram_counts["gram"].combine_chunks(), np.uint32)[
            0
        ].reshape(-1, order)
        models[language] = CharacterModel(ngrams, ngram_counts["count"].to_numpy())
    return models


def _calibrate(
    sample: DataFrame, models: dict[str, CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's median cross-entropy on its own texts, and Platt coefficients for the excess over it."""
    broadcast_models = sample.sparkSession.sparkContext.broadcast(list(models.values()))
    languages = pa.array(list(models))

    def score_true_language(batch: pa.RecordBatch) -> Columns:
        entropies = (
            CharacterNgrams(batch["text"], order)
            .costs(broadcast_models.value)
            .cross_entropies()
        )
        language_ids = pc.index_in(batch["lang"], languages).to_numpy()
        return {
            "language": language_ids,
            "bits": entropies[np.arange(len(batch)), language_ids],
        }

    scored = map_slices(
        repartition_if_small(sample), score_true_language, "language INT, bits DOUBLE"
    )
    medians = scored.groupBy("language").agg(F.median("bits"))
    baselines = np.array(
        [
            median
            for _, median in sorted(
                collect_bounded(medians, "languages", MAX_LANGUAGES)
            )
        ]
    )
    penalties = np.diag(
        np.full(len(models), np.inf if len(models) > 1 else _ASSUMED_FOREIGN_BITS)
    )

    def compute_excess_entropy(batch: pa.RecordBatch) -> Columns:
        costs = CharacterNgrams(batch["text"], order).costs(broadcast_models.value)
        leave_one_out_baselines = (
            baselines - penalties[pc.index_in(batch["lang"], languages).to_numpy()]
        )
        return {
            "known": costs.excess(baselines),
            "foreign": costs.excess(leave_one_out_baselines),
        }

    examples = map_slices(
        repartition_if_small(sample),
        compute_excess_entropy,
        "known DOUBLE, foreign DOUBLE",
    ).toArrow()
    return baselines, _fit_platt_scaling(
        *(np.sort(column.to_numpy()) for column in examples.columns)
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept to two classes of equal size. Platt's label smoothing keeps both finite."""
    smoothing = 1 / (len(positives) + 2)
    design = np.vander(np.concatenate([positives, negatives]), 2)
    targets = np.repeat([1 - smoothing, smoothing], len(positives))
    weights = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(design @ weights)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - fitted))
    return weights


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with their baseline cross-entropies (`usual_bits`) and Platt scaling coefficients (`curve`)."""

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    order: int
    usual_bits: np.ndarray
    curve: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int = 4, sample_bytes: int = 8 << 20
    ) -> Self:
        """Train on the deduplicated `examples` that have a non-null `lang` and at least one letter in `text`.

        Training uses a sample: every language gets an equal share of `sample_bytes`, which its last text may exceed.
        This also bounds the model size. Every fifth text is held out for calibration; a language with fewer than five
        texts is calibrated on its training data.
        """
        with scratch_scope(examples.sparkSession):
            sample = stored(_sample_by_language(examples, sample_bytes))
            is_holdout = F.col("number") % _CALIBRATION_STRIDE == 0
            models = _train(sample.filter(~is_holdout), order)
            if not models:
                return cls([], [], order, np.empty(0), np.zeros(2))
            holdout_langs = sample.filter(
                F.col("number") == _CALIBRATION_STRIDE
            ).select("lang")
            lacks_holdout = ~F.col("lang").isin(
                [
                    row.lang
                    for row in collect_bounded(
                        holdout_langs, "languages", MAX_LANGUAGES
                    )
                ]
            )
            baselines, coefficients = _calibrate(
                sample.filter(is_holdout | lacks_holdout), models, order
            )
        return cls(list(models), list(models.values()), order, baselines, coefficients)

    def _predict(self, texts: pa.Array, min_fit: float) -> Columns:
        if not self.models:
            n_texts = len(texts)
            return {
                "language": [UNDETERMINED] * n_texts,
                "score": [0.0] * n_texts,
                "rejected": [True] * n_texts,
            }
        char_ngrams = CharacterNgrams(texts, self.order)
        costs = char_ngrams.costs(self.models)
        entropies = costs.cross_entropies()
        best_ids = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        fit_probability = _logistic(
            np.polyval(self.curve, min_entropy - self.usual_bits[best_ids])
        )
        known_probability = _logistic(
            np.polyval(self.curve, costs.excess(self.usual_bits))
        )
        posterior = 1 / np.exp2(
            (min_entropy[:, None] - entropies) * char_ngrams.lengths[:, None]
        ).sum(axis=1)
        return {
            "language": pc.if_else(
                char_ngrams.has_letter,
                pa.array(self.languages).take(best_ids),
                UNDETERMINED,
            ),
            "score": fit_probability * posterior * char_ngrams.has_letter,
            "cross_entropy": pa.array(min_entropy, mask=~char_ngrams.has_letter),
            "rejected": ~char_ngrams.has_letter | (known_probability < min_fit),
        }

    def prediction(
        self, spark: SparkSession, text_col: str = "text", min_fit: float = 0.5
    ) -> Column:
        """Return a struct column with the whole text's `language`, `score` (probability), `cross_entropy` and `rejected`.

        A text is rejected if the probability that it is written in known languages is below `min_fit`. A mix of known
        languages gets a low score but isn't rejected. Ties are broken alphabetically. If a text has no letters, or no
        models were trained, it is labelled `und` and rejected, with a score of 0 and a null cross-entropy.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark,
            lambda texts: broadcast_model.value._predict(texts, min_fit),
            _PREDICTION_SCHEMA,
        )(sanitize_text(text_col))

    def identify(self, docs: DataFrame, min_fit: float = 0.5) -> DataFrame:
        """Return `doc_id` and the `prediction` fields for each document."""
        prediction = self.prediction(docs.sparkSession, min_fit=min_fit).alias(
            "prediction"
        )
        return (
            repartition_if_small(docs)
            .select("doc_id", prediction)
            .select("doc_id", "prediction.*")
        )

    def drop_rejected(self, docs: DataFrame, min_fit: float = 0.5) -> DataFrame:
        """Filter `docs` to the rows written in known languages."""
        return repartition_if_small(docs).filter(
            ~self.prediction(docs.sparkSession, min_fit=min_fit).rejected
        )
