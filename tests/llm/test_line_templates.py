import re
from collections import defaultdict
from math import ceil

import pytest

from rowferry.llm.line_templates import (
    TemplateOptions,
    drop_boilerplate,
    strip_boilerplate,
)
from rowferry.llm.queries import boilerplate_removal, read_table
from tests.comparing import collect_sorted
from tests.llm.corpus import documents, random_text, random_words, words_of

FOOTER = "All rights reserved."


def brute_force_dropped_lines(docs, options=TemplateOptions()):
    """Return each document ID with the indices of the lines to drop."""

    def to_pattern(line):
        masked = tuple(
            None if re.search("[0-9@/]", token) else token for token in words_of(line)
        )
        return masked if any(masked) else tuple(words_of(line))

    def get_fields(pattern):
        return [
            (len(pattern), pattern[: options.leading_tokens], *field)
            for field in enumerate(pattern)
        ]

    def infer_template(pattern):
        sorted_counts = sorted(
            (field_counts[field] for field in get_fields(pattern)), reverse=True
        )
        cutoff = sorted_counts[ceil(len(pattern) * options.constant_percent / 100) - 1]
        return tuple(
            field
            for field in get_fields(pattern)
            if cutoff == 1 or 2 * field_counts[field] >= max(cutoff, 4)
        )

    patterns_by_text = {
        text: list(map(to_pattern, text.split("\n"))) for _, text in docs
    }
    field_counts = defaultdict(int)
    texts_by_template = defaultdict(set)
    for field in (
        field
        for patterns in patterns_by_text.values()
        for pattern in set(patterns)
        for field in get_fields(pattern)
    ):
        field_counts[field] += 1
    for text, pattern in (
        (text, pattern)
        for text, patterns in patterns_by_text.items()
        for pattern in patterns
        if pattern
    ):
        texts_by_template[infer_template(pattern)].add(text)
    distinct_patterns = {
        pattern
        for patterns in patterns_by_text.values()
        for pattern in patterns
        if pattern
    }
    boilerplate = {
        pattern
        for pattern in distinct_patterns
        if len(texts_by_template[infer_template(pattern)]) >= options.min_texts
    }
    return [
        (
            doc_id,
            [
                n
                for n, pattern in enumerate(patterns_by_text[text])
                if pattern in boilerplate
            ],
        )
        for doc_id, text in docs
    ]


def test_strips_templates_with_variable_fields_and_preserves_prose(spark):
    def make_page(n):
        name = random_text(("name", n), 1)
        day = ["Monday", "Tuesday", "Friday"][n % 3]
        return [
            f"Posted by {name} on {day} in the news section",
            random_text(n, 9),
            "",
            f"{n} comments, page {n}/9",
            FOOTER,
        ]

    similar_prose = "Posted by nobody, this notice has gone quite unread"
    texts = ["\n".join(make_page(n)) for n in range(9)] + [similar_prose]
    expected = [(n, f"{random_text(n, 9)}\n", [0, 3, 4]) for n in range(9)] + [
        (9, similar_prose, [])
    ]
    assert (
        collect_sorted(strip_boilerplate(documents(spark, enumerate(texts))))
        == expected
    )


def test_duplicate_documents_repeated_lines_and_numeric_rows_are_not_boilerplate(spark):
    texts = (
        ["copied text\nof two lines"] * 9
        + ["echo\n" * 9]
        + [f"{n} {n + 1}.5 2{n}" for n in range(9)]
    )
    texts += [f"{random_text(n, 5)}\nin only four texts" for n in range(4)]
    assert collect_sorted(
        strip_boilerplate(documents(spark, enumerate(texts))), "doc_id", "text"
    ) == list(enumerate(texts))


@pytest.mark.parametrize(
    "options",
    [TemplateOptions(), TemplateOptions(1, 50, 3), TemplateOptions(0, 100, 2)],
)
def test_small_vocabulary_lines_match_brute_force(spark, as_if_large, options):
    def make_line(seed):
        return " ".join(random_words(seed, sum(seed) % 7, vocabulary=3 + seed[1] * 3))

    docs = [
        (n, "\n".join(make_line((n, line_number)) for line_number in range(5)))
        for n in range(120)
    ]
    actual = collect_sorted(
        strip_boilerplate(documents(spark, docs), options), "doc_id", "dropped_lines"
    )
    assert actual == brute_force_dropped_lines(docs, options)


def test_preserves_columns_in_edge_cases_and_drops_boilerplate_only_documents(spark):
    long_text = "\n".join(random_text(n, 3) for n in range(30_000))
    input_rows = [
        (None, f"a\n{FOOTER}"),
        *[(1, f"b\n{FOOTER}")] * 2,
        (1, f"{FOOTER}\nc"),
        (2, None),
        (3, " "),
    ]
    expected = [
        (None, "a"),
        (1, "b"),
        (1, "b"),
        (1, "c"),
        (2, None),
        (3, " "),
        (5, long_text),
    ]
    docs = documents(
        spark, [*input_rows, (4, f"{FOOTER}\n"), (5, f"{long_text}\n {FOOTER}\r")]
    )
    assert collect_sorted(drop_boilerplate(docs)) == collect_sorted(
        documents(spark, expected)
    )
    assert collect_sorted(drop_boilerplate(documents(spark, []))) == []


def test_keep_first_preserves_template_in_first_document_and_its_near_duplicates(spark):
    near_duplicate_texts = [
        f"{random_text('a', 60)}\n{random_text('b', 60)} {random_text(n, 2)}\n{FOOTER}"
        for n in range(9)
    ]
    texts = (
        [f"{random_text(0, 50)}\n{FOOTER}"] * 2
        + near_duplicate_texts
        + [f"{random_text('a', 60)}\n{random_text('c', 500)}"]
    )
    stripped = strip_boilerplate(
        documents(spark, enumerate(texts)), TemplateOptions(keep_first=True)
    )
    assert [
        lines for _, lines in collect_sorted(stripped, "doc_id", "dropped_lines")
    ] == [[]] * 2 + [[2]] * 9 + [[0]]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_dropped_lines(
        collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert (
        collect_sorted(
            boilerplate_removal(spark, sample_dir), "doc_id", "dropped_lines"
        )
        == expected
    )
    assert any(lines for _, lines in expected)
