"""Language-independent text statistics, transformed to be approximately normally distributed within a class."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.words import Words, code_points, unicode_categories

NAMES = (
    "words",
    "words_per_line",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "repeated_trigrams",
    "upper_case",
    "digits",
    "sentence_marks",
    "symbols",
)

_SYMBOL, _LETTER, _UPPER, _DIGIT, _SENTENCE_MARK, _SPACE, _NEWLINE = _KINDS = range(7)
_SHORT_WORD, _LONG_WORD = 3, 15


@cache
def _build_character_classes() -> np.ndarray:
    categories = unicode_categories()
    char_classes = np.full(len(categories), _SYMBOL, np.uint8)
    major_categories = categories.astype("S1")
    char_classes[(major_categories == b"L") | (major_categories == b"M")] = _LETTER
    char_classes[categories == b"Lu"] = _UPPER
    char_classes[major_categories == b"N"] = _DIGIT
    char_classes[major_categories == b"Z"] = _SPACE
    for chars, char_class in (
        (".,。、，।", _SENTENCE_MARK),
        ("\t\r", _SPACE),
        ("\n", _NEWLINE),
    ):
        char_classes[list(map(ord, chars))] = char_class
    return char_classes


def _share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Apply the variance-stabilising arcsine square root transform to `counts / totals`, treating 0 / 0 as 0."""
    return np.arcsin(np.sqrt(counts / np.maximum(totals, 1)))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in `NAMES`. All values are finite."""
    chars, offsets = code_points(texts)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(_KINDS), np.diff(offsets))
        + _build_character_classes()[chars]
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )
    non_space_counts = np.diff(offsets) - class_counts[_SPACE] - class_counts[_NEWLINE]

    words = Words(pc.ascii_lower(texts))
    word_lengths = pc.utf8_length(words.values).to_numpy()
    _, frequencies, word_offsets = ragged.distinct(words.hashes, words.offsets)
    trigram_starts, trigram_offsets = words.window_starts(3)
    trigram_counts = np.diff(trigram_offsets)
    distinct_trigram_counts = np.diff(
        ragged.distinct(words.span_hashes(trigram_starts, 3), trigram_offsets)[2]
    )

    statistics = {
        "words": np.log1p(words.counts),
        "words_per_line": np.log1p(words.counts / (class_counts[_NEWLINE] + 1)),
        "word_length": np.log1p(non_space_counts / np.maximum(words.counts, 1)),
        "short_words": _share(
            ragged.row_sums(word_lengths <= _SHORT_WORD, words.offsets), words.counts
        ),
        "long_words": _share(
            ragged.row_sums(word_lengths >= _LONG_WORD, words.offsets), words.counts
        ),
        "distinct_words": _share(np.diff(word_offsets), words.counts),
        "commonest_word": _share(
            ragged.reduce_rows(np.maximum, frequencies, word_offsets), words.counts
        ),
        "repeated_trigrams": _share(
            trigram_counts - distinct_trigram_counts, trigram_counts
        ),
        "upper_case": _share(
            class_counts[_UPPER], class_counts[_UPPER] + class_counts[_LETTER]
        ),
        "digits": _share(class_counts[_DIGIT], non_space_counts),
        "sentence_marks": _share(class_counts[_SENTENCE_MARK], non_space_counts),
        "symbols": _share(class_counts[_SYMBOL], non_space_counts),
    }
    return np.column_stack([statistics[name] for name in NAMES])
