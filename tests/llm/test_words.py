import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm.documents import select_keyed_texts, join_document_results
from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.words import Words, code_points, hash_strings
from rowferry.llm.storage import stored, storing_result
from rowferry.llm.tasks import map_slices
from tests.builders import setting
from tests.comparing import collect_sorted
from tests.llm.corpus import documents, words_of

TEXTS = st.lists(
    st.text(st.sampled_from("ab\0 \t\n\v\f\r\x1c\x85\xa0木🙂"), max_size=30), max_size=6
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_word_and_character_splitting_matches_python(texts):
    sliced = pa.array(["not this one", *texts])[1:]
    words = Words(sliced)
    assert ragged.to_lists(words.values, words.offsets).to_pylist() == list(
        map(words_of, texts)
    )
    rejoined = words.joined(np.arange(len(words.values)), words.offsets)
    assert rejoined.to_pylist() == [" ".join(words_of(text)) for text in texts]
    assert ragged.to_lists(*code_points(sliced)).to_pylist() == [
        list(map(ord, text)) for text in texts
    ]


def test_hashes_match_if_and_only_if_strings_are_equal():
    strings = [
        "",
        "\0",
        "a",
        "a\0",
        "b" * 8,
        "b" * 9,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    strings += ["x" * 5000 + suffix for suffix in "ab"]
    hashes = hash_strings(pa.array(strings + strings[::-1])).tolist()
    assert len(set(hashes)) == len(strings)
    assert hashes == hashes[::-1]


def test_span_hashes_depend_on_content_not_position():
    hashes = Words(pa.array(["a b c", "x a b b a"])).span_hashes(np.array([0, 4, 6]), 2)
    assert hashes[0] == hashes[1] != hashes[2]


def test_map_slices_limits_batch_size_and_isolates_oversized_rows(spark):
    texts = (
        documents(spark, enumerate(["x" * 100] * 50 + ["y" * 5000]))
        .select("text")
        .coalesce(1)
    )
    sizes = collect_sorted(
        map_slices(
            texts,
            lambda batch: {"n": [len(batch)], "size": [batch.nbytes]},
            "n INT, size INT",
            1000,
        )
    )
    assert sum(count for count, _ in sizes) == 51
    assert all(size <= 1000 or count == 1 for count, size in sizes)


def test_invalid_utf8_bytes_are_replaced(spark):
    # The malformed text is synthetic test data.
    malformed_docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted(select_keyed_texts(malformed_docs), "text") == [("a�b",)]


def test_results_join_to_documents_with_null_or_duplicate_ids(spark):
    docs = documents(spark, [(None, "a"), (None, "b"), (1, "a"), (1, "b"), (1, "b")])
    results = (
        select_keyed_texts(docs)
        .filter("text = 'b'")
        .distinct()
        .withColumnRenamed("text", "found")
    )
    expected = [
        (None, "a", None),
        (None, "b", "b"),
        (1, "a", None),
        (1, "b", "b"),
        (1, "b", "b"),
    ]
    assert (
        collect_sorted(
            join_document_results(docs, results), "doc_id", "document.text", "found"
        )
        == expected
    )


def test_only_final_result_remains_in_checkpoint_dir(spark, tmp_path):
    with setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        with setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            result = storing_result(lambda df: stored(stored(df)))(spark.range(3))
    assert collect_sorted(result) == [(0,), (1,), (2,)]
    assert len(list(tmp_path.glob("rowferry/*"))) == 1
