import re
from contextlib import nullcontext

import pytest

from rowferry.llm.decontamination import detect_contamination, drop_contaminated
from rowferry.llm.queries import benchmark_contamination
from tests.builders import create_df, nothing_is_small
from tests.comparing import assert_matches_sql, collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    ascii_lower,
    random_text,
    random_words,
    statement,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id BIGINT, text STRING", items)
    )


def brute_force_contamination(docs, items, window_words):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    for doc_id, text in docs:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item_words in (
            (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
        ):
            width = min(len(item_words), window_words)
            windows = [
                item_words[i : i + width] for i in range(len(item_words) - width + 1)
            ]
            for start in (
                i for i in range(len(words)) if words[i : i + width] in windows
            ):
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


@pytest.mark.parametrize(
    "plans, window_words", [(nullcontext, 10), (nothing_is_small, 7), (nullcontext, 3)]
)
def test_matches_brute_force_on_small_vocabulary(spark, plans, window_words):
    docs = [
        (n, " ".join(random_words(n, n * 3, vocabulary=2 + n % 2))) for n in range(40)
    ]
    items = [
        (n, " ".join(random_words(-n, size, vocabulary=2)))
        for n, size in enumerate([4, 5, 8, 10, 11, 30], 7)
    ]
    with plans(spark):
        actual = collect_sorted(
            detect_contamination(
                documents(spark, docs), benchmark(spark, items), window_words
            ),
            *RESULT_COLUMNS,
        )
    assert actual == list(brute_force_contamination(docs, items, window_words))


def test_match_ignores_ascii_case_and_punctuation_but_requires_full_window(spark):
    texts = [
        f"x, {BENCHMARK_ITEM.upper().replace(' ', '_-')}! y",
        " ".join(BENCHMARK_ITEM.split()[:9]),
        "École",
        "école",
        f"{BENCHMARK_ITEM} {BENCHMARK_ITEM}",
    ]
    result_df = detect_contamination(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM), (3, "école")]),
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == [
        (0, 14, 12, ["10", "9"], True),
        (1, 9, 0, [], False),
        (2, 1, 0, [], False),
        (3, 1, 1, ["3"], True),
        (4, 24, 24, ["10", "9"], True),
    ]


def test_window_match_requires_consecutive_shingles(spark):
    words = BENCHMARK_ITEM.split()[:10]
    gapped_docs = [
        (split_at, " ".join([*words[: split_at + 4], "gap", *words[split_at:]]))
        for split_at in range(1, 6)
    ]
    split_docs = [
        (6, " ".join([*words[:9], "other"])),
        (6, " ".join(["other", *words[1:]])),
    ]
    docs_df = documents(spark, [*gapped_docs, *split_docs, (7, " ".join(words))])
    result_df = detect_contamination(docs_df, benchmark(spark, [(1, " ".join(words))]))
    assert collect_sorted(result_df.filter("contaminated"), *RESULT_COLUMNS) == [
        (7, 10, 10, ["1"], True)
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    docs = [
        (1, None),
        (2, " .,"),
        (None, BENCHMARK_ITEM),
        (4, "nameless"),
        (4, "nameless"),
        (4, "clean"),
    ]
    docs.append((5, f"{random_text(0, 200_000)} {BENCHMARK_ITEM}"))
    benchmark_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (2, None),
            (3, "?!"),
            (None, "nameless"),
        ],
    )
    assert collect_sorted(
        detect_contamination(documents(spark, docs), benchmark_df), *RESULT_COLUMNS
    ) == [
        (None, 12, 12, ["1"], True),
        (1, 0, 0, [], False),
        (2, 0, 0, [], False),
        (4, 1, 0, [], False),
        (4, 1, 1, [], True),
        (4, 1, 1, [], True),
        (5, 200_012, 12, ["1"], True),
    ]
    clean_df = drop_contaminated(documents(spark, docs), benchmark_df)
    assert collect_sorted(clean_df) == collect_sorted(
        documents(spark, sort_rows([(1, None), (2, " .,"), (4, "clean")]))
    )


def test_handles_empty_inputs(spark):
    assert (
        collect_sorted(
            detect_contamination(
                documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
            )
        )
        == []
    )
    result_df = detect_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == [(1, 12, 0, [], False)]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result_df, statement("benchmark_contamination"), sample_dir)
    assert not result_df.filter("contaminated").isEmpty()
