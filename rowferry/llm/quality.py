"""Document quality classifier using regularised quadratic discriminant analysis (QDA) on text statistics.

High-quality prose forms one tight cluster in feature space, while low-quality text deviates from it in many directions.
One Gaussian per class captures this, which a linear decision boundary cannot.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.documents import select_keyed_texts
from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.text_statistics import NAMES, text_statistics
from rowferry.llm.storage import stored
from rowferry.llm.tasks import Columns, map_partitions, map_slices
from rowferry.sizes import collect_bounded

# Prevents a feature with zero variance in the training data from dominating the prediction.
_MIN_VARIANCE = 1e-4
# One Gram matrix per label, over the features with a constant 1 prepended.
_MOMENTS_SHAPE = (2, len(NAMES) + 1, len(NAMES) + 1)


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(NAMES))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and a `statistics` array computed over its full text."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        offsets = np.arange(len(batch) + 1) * len(NAMES)
        return {
            "doc_id": batch["doc_id"],
            "statistics": ragged.to_lists(
                text_statistics(batch["text"]).ravel(), offsets
            ),
        }

    return map_slices(
        select_keyed_texts(docs).drop("text_hash"),
        extract_features,
        "doc_id BIGINT, statistics ARRAY<DOUBLE>",
    )


def _compute_moments(labelled: DataFrame) -> np.ndarray:
    """Compute the fixed-size sufficient statistics for fitting the model, pre-aggregating within each partition."""

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(_MOMENTS_SHAPE)
        for batch in batches:
            features, labels = (
                np.insert(_to_feature_matrix(batch), 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            sums += [
                features[labels == label].T @ features[labels == label]
                for label in (0, 1)
            ]
        yield {"cell": np.flatnonzero(sums), "value": sums[sums != 0]}

    totals = (
        map_partitions(labelled, accumulate_moments, "cell INT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros(_MOMENTS_SHAPE)
    for cell, value in collect_bounded(totals, "moments", moments.size):
        moments.flat[cell] = value
    return moments


def _mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)


class Gaussian:
    """Multivariate normal distribution. The inverse Cholesky factor of its covariance is precomputed for all tasks."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        factor = np.linalg.cholesky(covariance)
        self._mean = mean
        self._whitening = np.linalg.inv(factor).T
        self._half_log_determinant = np.log(np.diag(factor)).sum()

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, omitting the constant term shared by all Gaussians of this dimension."""
        squared_mahalanobis = np.square((points - self._mean) @ self._whitening).sum(
            axis=1
        )
        return -squared_mahalanobis / 2 - self._half_log_determinant


@dataclass(frozen=True)
class QualityModel:
    """Feature distributions for `bad` and `good` documents, and the prior log odds of the good class."""

    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        pooling: float = 0.02,
        shrinkage: float = 0.02,
    ) -> Self:
        """Fit on all rows from `compute_document_statistics` with a match in `labels` (`doc_id`, `label` 0 or 1).

        Each class covariance is blended with the pooled covariance by weight `pooling`, then shrunk towards the
        diagonal matrix of overall variances by weight `shrinkage`. Null and invalid labels are ignored, duplicate
        labels count once, and documents with conflicting labels are excluded. If either class is missing, the model
        scores every text as the smoothed fraction of good documents, which is 0.5 when there are no labels.
        """
        valid_labels = labels.select(
            "doc_id", F.col("label").cast("int").alias("label")
        ).filter("label IN (0, 1)")
        label_ranges = valid_labels.groupBy("doc_id").agg(
            F.min("label").alias("label"), F.max("label").alias("highest")
        )
        labelled = statistics.join(
            stored(label_ranges.filter("label = highest")), "doc_id"
        )
        moments = _compute_moments(labelled.select("label", "statistics"))

        counts = moments[:, 0, 0]
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            standard_normal = Gaussian(np.zeros(len(NAMES)), np.eye(len(NAMES)))
            return cls(standard_normal, standard_normal, prior_log_odds)

        means, scatters = zip(*map(_mean_and_scatter, moments))
        pooled = sum(scatters) / counts.sum()
        variances = np.diag(_mean_and_scatter(moments.sum(axis=0))[1]) / counts.sum()
        ridge = np.diag(shrinkage * variances + _MIN_VARIANCE)
        blended = (
            (1 - pooling) * scatter / count + pooling * pooled
            for scatter, count in zip(scatters, counts)
        )
        bad, good = (
            Gaussian(mean, (1 - shrinkage) * covariance + ridge)
            for mean, covariance in zip(means, blended)
        )
        return cls(bad, good, prior_log_odds)

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (probability of label 1) and `log_odds` per row of `compute_document_statistics`."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            features = _to_feature_matrix(batch)
            log_odds = self.prior_log_odds + (
                self.good.log_density(features) - self.bad.log_density(features)
            )
            return {
                "doc_id": batch["doc_id"],
                "score": np.exp(-np.logaddexp(0, -log_odds)),
                "log_odds": log_odds,
            }

        return map_slices(
            statistics, score_batch, "doc_id BIGINT, score DOUBLE, log_odds DOUBLE"
        )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a `QualityModel` on the labelled documents and score all documents, reading each text once.

    A document's score depends only on its text. Null and empty texts are scored normally, with all statistics set to 0.
    """
    statistics = stored(compute_document_statistics(docs))
    return QualityModel.fit(statistics, labels).score(statistics)
