from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm.kernels import kneser_ney
from rowferry.llm.kernels.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModel,
    CharacterNgrams,
)
from rowferry.llm.language import LanguageIdentifier
from rowferry.llm.queries import languages, read_table
from tests.builders import create_df
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    documents,
    synthetic_language_text,
    with_conflicting_columns,
)

# Synthetic languages used only in tests.
SYLLABLES = {
    "aa": "ka ki ku ma mi na",
    "bb": "ro re sto tre mo né",
    "cc": "да не по ми ра",
}
UNKNOWN_SYLLABLES = "ak ik or er am ts"
EXAMPLES = [
    (name, synthetic_language_text(syllables, n, 80))
    for name, syllables in SYLLABLES.items()
    for n in range(30)
]


def create_examples_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "lang STRING, text STRING", rows))


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        create_examples_df(
            spark, [*EXAMPLES, (None, "unlabelled"), ("dd", None), ("dd", "123")]
        )
    )


def trigrams(text):
    return [f"  {text}"[i : i + 3] for i in range(len(text))]


def model_from_counts(counts):
    return CharacterModel(
        np.array([list(map(ord, ngram)) for ngram in counts], np.uint32),
        np.array([*counts.values()]),
    )


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(higher_order[1:] for higher_order in counts), ngram[1:]
    )
    successor_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropies_match_reference_across_blocks(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_BLOCK_CHARACTERS", 7)
    monkeypatch.setattr(kneser_ney, "_SEGMENT_CHARACTERS", 5)
    ngram_counts = Counter()
    for ngrams, counts in CharacterNgrams(
        pa.array(["Abra, cad-abra!", "", "12 barbara"]), 3
    ).gram_counts():
        ngram_counts.update(
            {"".join(map(chr, ngram)): count for ngram, count in zip(ngrams, counts)}
        )
    assert ngram_counts == Counter(trigrams("abra cad abra ") + trigrams("barbara"))

    texts = ["a bad cabana", "木", "abra"]
    expected = [
        -np.mean(
            [
                log2(reference_probability(ngram_counts, ngram))
                for ngram in trigrams(text)
            ]
        )
        for text in texts
    ]
    assert CharacterNgrams(pa.array(texts), 3).costs(
        [model_from_counts(ngram_counts)]
    ).cross_entropies()[:, 0] == pytest.approx(expected)


@pytest.mark.parametrize("context", ["ab", "xb", "xy"])
def test_probabilities_sum_to_one(context):
    ngrams = np.array(
        [[*map(ord, context), code_point] for code_point in range(ALPHABET_SIZE)],
        np.uint32,
    )
    assert model_from_counts(Counter(trigrams("abra cad abra"))).probabilities(
        ngrams
    ).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    texts = [
        synthetic_language_text(syllables, "new", 30).upper()
        for syllables in (*SYLLABLES.values(), UNKNOWN_SYLLABLES, "木 林 森")
    ]
    predictions = collect_sorted(
        identifier.identify(documents(spark, enumerate(texts))),
        "doc_id",
        "language",
        "rejected",
        "score",
    )
    assert (
        [row[1] for row in predictions[:3]] == identifier.languages == list(SYLLABLES)
    )
    assert [(rejected, score > 0.5) for _, _, rejected, score in predictions] == [
        (False, True)
    ] * 3 + [(True, False)] * 2


def test_mixed_language_text_is_rejected_only_for_unknown_languages(spark, identifier):
    primary_text = synthetic_language_text(SYLLABLES["aa"], "new", 150)
    texts = [
        f"{primary_text} {synthetic_language_text(SYLLABLES['bb'], 'new', 100)}",
        f"{primary_text} {synthetic_language_text(UNKNOWN_SYLLABLES, 'new', 1500)}",
    ]
    predictions = identifier.identify(documents(spark, enumerate(texts)))
    assert collect_sorted(predictions, "doc_id", "rejected") == [(0, False), (1, True)]
    assert collect_sorted(predictions.filter("doc_id = 0"), "language") == [("aa",)]


def test_alphanumeric_ids_are_ignored_unless_text_has_no_other_letters(
    spark, identifier
):
    # The checksum is synthetic test data.
    sentence = synthetic_language_text(SYLLABLES["aa"], "new", 5)
    checksum = "9fd4e0cbbf71dd3cfe8bcdf2fcdb"
    predictions = identifier.identify(
        documents(
            spark, enumerate([f"{sentence}.", f"{sentence}={checksum}", checksum])
        )
    )
    plain, with_checksum, checksum_only = (
        row[1:]
        for row in collect_sorted(
            predictions, "doc_id", "language", "rejected", "cross_entropy"
        )
    )
    assert plain == with_checksum and plain[:2] == ("aa", False)
    assert checksum_only[0] in SYLLABLES and checksum_only[1]


@pytest.mark.parametrize(
    "texts, lengths",
    [(["木3林", "ab", "1 c"], [3, 2, 1]), ([""], [0]), (["", "7", ""], [0] * 3)],
)
def test_alphanumeric_ids_end_at_script_and_text_boundaries(texts, lengths):
    ngrams = CharacterNgrams(pa.array(texts), 3)
    assert ngrams.lengths.tolist() == lengths
    assert np.isfinite(
        ngrams.costs([model_from_counts(Counter(trigrams("abra")))]).excess(np.ones(1))
    ).all()


def test_handles_edge_cases_and_scores_long_documents_in_full(spark, identifier):
    long_text = f"{synthetic_language_text(SYLLABLES['aa'], 0, 2000)} {synthetic_language_text(SYLLABLES['bb'], 0, 400_000)}"
    accepted_rows = [(None, EXAMPLES[0][1]), (4, long_text), (4, long_text)]
    docs = documents(spark, [(1, None), (2, ""), (3, "12 + 3́"), *accepted_rows])
    predictions = identifier.identify(docs)
    expected = [(None, "aa"), (1, "und"), (2, "und"), (3, "und"), (4, "bb"), (4, "bb")]
    assert collect_sorted(predictions, "doc_id", "language") == expected
    assert set(
        collect_sorted(
            predictions.filter("language = 'und'"), "score", "cross_entropy", "rejected"
        )
    ) == {(0, None, True)}
    assert collect_sorted(identifier.drop_rejected(docs)) == collect_sorted(
        documents(spark, accepted_rows)
    )
    assert collect_sorted(identifier.identify(documents(spark, []))) == []


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], ("und", True)),
        (EXAMPLES[:1], ("aa", False)),
        ([("b", EXAMPLES[0][1]), ("a", EXAMPLES[0][1]), *EXAMPLES[30:]], ("a", False)),
    ],
    ids=["no language", "one text", "a tie"],
)
def test_fit_with_few_training_examples(spark, rows, expected):
    predictions = LanguageIdentifier.fit(create_examples_df(spark, rows)).identify(
        documents(spark, [(1, EXAMPLES[1][1])])
    )
    assert collect_sorted(predictions, "language", "rejected") == [expected]


def test_small_sample_includes_every_language(spark):
    identifier = LanguageIdentifier.fit(
        create_examples_df(spark, EXAMPLES[:61]), sample_bytes=10
    )
    assert identifier.languages == list(SYLLABLES)


def test_held_out_accuracy_and_rejection_rate(spark, larger_sample_dir):
    predictions = languages(spark, larger_sample_dir).join(
        read_table(spark, larger_sample_dir, "documents"), "doc_id"
    )
    ((accuracy, rejection_rate),) = collect_sorted(
        predictions.filter("held_out"),
        "avg(int(lang = lang_pred))",
        "avg(int(rejected))",
    )
    assert accuracy >= 0.98
    assert rejection_rate <= 0.02
