import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rowferry.llm.storage import stored
from tests.builders import arrow_table, create_df
from tests.comparing import collect_sorted
from tests.llm.corpus import synthetic_language_text, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Synthetic languages used only in tests.
SYLLABLES = {"aa": "ka ki ku ma mi na pa pi lu", "bb": "ro re sto tre mo né vo do ge"}


def random_text_in_language(language, seed, num_words=120):
    return synthetic_language_text(SYLLABLES[language], seed, num_words)


FOOTER = random_text_in_language("aa", "footer", 6)
LEAK = random_text_in_language("aa", "leak", 15)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    pq.write_table(
        arrow_table("item_id BIGINT, text STRING", [(1, LEAK), (2, None)]),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    clean_texts = {
        n: f"{random_text_in_language('aa', n)}\n{FOOTER}" for n in range(20)
    } | {n: random_text_in_language("bb", n) for n in range(20, 40)}
    clean_texts |= {
        None: random_text_in_language("aa", "nameless"),
        40: random_text_in_language("bb", "long", 30_000),
    }
    drops_by_stage = {
        "language_id": {
            50: None,
            51: "",
            52: "12 34",
            53: synthetic_language_text("ak ik or er am ts", 0, 100),
        },
        "line_dedup": {54: FOOTER},
        "ngram_jaccard_join": {55: clean_texts[21]}
        | {
            60 + n: f"{clean_texts[22]} {random_text_in_language('bb', -n, 2)}"
            for n in range(9)
        },
        "benchmark_decontamination": {
            57: f"{random_text_in_language('aa', 57)} {LEAK.upper()}"
        },
    }
    texts = clean_texts | {
        doc_id: text
        for cases in drops_by_stage.values()
        for doc_id, text in cases.items()
    }
    labels = dict.fromkeys(range(20), "aa") | dict.fromkeys(range(20, 40), "bb")
    rows = [
        (doc_id, text, labels.get(doc_id), None, None) for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, rows[30]])
    )

    filtered_df, expected_ids = docs_df, set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df, expected_ids = stored(
            stage(spark, filtered_df, str(corpus_dir))
        ), expected_ids - set(drops_by_stage[name])
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted(filtered_df, "doc_id")
        } == expected_ids
    assert collect_sorted(
        filtered_df.filter(filtered_df.text.contains(FOOTER)), "doc_id"
    ) == [(0,)]
    assert collect_sorted(filtered_df, "n_chars = length(text)") == [(True,)] * len(
        clean_texts
    )

    packed_df = corpus_pipeline.pack_sequences(spark, filtered_df, str(corpus_dir))
    assert collect_sorted(packed_df.filter("piece = 0"), "doc_id") == collect_sorted(
        filtered_df, "doc_id"
    )
    assert packed_df.filter(
        "offset + length > 2048 OR octet_length(token_ids) != 4 * length"
    ).isEmpty()


def test_empty_corpus_produces_no_sequences(spark, corpus_dir):
    pq.write_table(arrow_table(DOCUMENT_SCHEMA, []), corpus_dir / "documents.parquet")
    assert collect_sorted(corpus_pipeline.run(spark, str(corpus_dir))) == []
