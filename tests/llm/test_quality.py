import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm.kernels.text_statistics import NAMES, text_statistics
from rowferry.llm.quality import QualityModel, score_quality
from rowferry.llm.queries import quality_scores, read_table
from tests.builders import create_df
from tests.comparing import collect_sorted
from tests.llm.corpus import documents, random_text

LABEL_SCHEMA = "doc_id BIGINT, label INT"
HIGH_QUALITY_DOCS = [(n, random_text(n, 50 + n)) for n in range(30)]
# Synthetic low-quality documents used only in tests.
LOW_QUALITY_DOCS = [
    (n, random_text(n, n).upper().replace(" ", "!! ") if n % 2 else "spam " * n)
    for n in range(30, 60)
]
TRUE_LABELS = [(n, int(n < 30)) for n in range(60)]


def test_text_statistics_match_known_values():
    statistics = dict(zip(NAMES, text_statistics(pa.array(["Ab ab ab ab.\n7 #"]))[0]))
    ratios = {name: np.sin(value) ** 2 for name, value in statistics.items()}
    assert np.expm1([statistics[name] for name in NAMES[:3]]) == pytest.approx(
        [6, 3, 11 / 6]
    )
    expected = [1, 0, 4 / 6, 3 / 6, 0, 1 / 8, 1 / 11, 1 / 11, 1 / 11]
    assert [ratios[name] for name in NAMES[3:]] == pytest.approx(expected)


def test_scores_match_regularized_discriminant_formula(spark):
    rng = np.random.default_rng(0)
    pooling = 0.3
    shrinkage = 0.1
    samples_by_class = [
        rng.normal(1, 3, (40, len(NAMES))),
        rng.normal(0, 1, (60, len(NAMES))),
    ]
    samples = np.vstack(samples_by_class)
    statistics = create_df(
        spark, "doc_id BIGINT, statistics ARRAY<DOUBLE>", enumerate(samples.tolist())
    ).repartition(3)
    model = QualityModel.fit(
        statistics,
        create_df(spark, LABEL_SCHEMA, enumerate([0] * 40 + [1] * 60)),
        pooling,
        shrinkage,
    )

    pooled_cov = sum(
        np.cov(class_samples.T, bias=True) * len(class_samples)
        for class_samples in samples_by_class
    ) / len(samples)

    def log_joint(class_samples):
        blended_cov = (1 - pooling) * np.cov(
            class_samples.T, bias=True
        ) + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * samples.var(axis=0) + 1e-4
        )
        centred = samples - class_samples.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(covariance), centred
        )
        return (
            np.log(len(class_samples) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    log_odds = [
        value
        for _, value in collect_sorted(model.score(statistics), "doc_id", "log_odds")
    ]
    assert log_odds == pytest.approx(
        log_joint(samples_by_class[1]) - log_joint(samples_by_class[0])
    )


def test_scores_edge_case_documents_and_ignores_invalid_or_duplicate_labels(spark):
    edge_cases = [
        (60, None),
        (61, ""),
        (None, random_text("a", 70)),
        (62, "spam " * 500_000),
        (62, "spam " * 500_000),
    ]
    docs = documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + edge_cases)
    scores = collect_sorted(
        score_quality(docs, create_df(spark, LABEL_SCHEMA, TRUE_LABELS)),
        "doc_id",
        "score",
    )
    assert len(scores) == 65
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[60] == dict(scores)[61]
    assert dict(scores)[62] < 0.1 < 0.9 < dict(scores)[None]

    noisy_labels = create_df(
        spark,
        LABEL_SCHEMA,
        TRUE_LABELS * 2 + [(None, 1), (60, None), (61, 7), (62, 0), (62, 1), (99, 1)],
    )
    assert dict(
        collect_sorted(score_quality(docs, noisy_labels), "doc_id", "score")
    ) == pytest.approx(dict(scores))


@pytest.mark.parametrize("labels, share", [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    scores = collect_sorted(
        score_quality(
            documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
            create_df(spark, LABEL_SCHEMA, labels),
        ),
        "score",
    )
    assert [score for (score,) in scores] == pytest.approx([share] * 60)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            score_quality(
                documents(spark, []), create_df(spark, LABEL_SCHEMA, TRUE_LABELS)
            )
        )
        == []
    )


def test_held_out_recall_is_high_for_both_classes(spark, larger_sample_dir):
    scored = quality_scores(spark, larger_sample_dir).join(
        read_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    outcomes = np.array(
        collect_sorted(scored.filter("held_out"), "quality", "predicted")
    )
    assert all(
        (outcomes[outcomes[:, 0] == label, 1] == label).mean() >= 0.9
        for label in (0, 1)
    )
