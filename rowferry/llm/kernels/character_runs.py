"""CLIP-style pre-tokenization: lowercase words and split them into letter runs, symbol runs and single digits."""

import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowferry.llm.kernels import ragged
from rowferry.llm.kernels.words import code_points

RUN_END = "</w>"

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_MODEL = {
    "type": "BPE",
    "end_of_word_suffix": RUN_END,
    "continuing_subword_prefix": None,
    "ignore_merges": False,
}

# A character's class is the number of runs in "a" plus two copies of it: 1 for letters, 2 for symbols, 3 for digits.
_UNSEEN, _DIGIT, _CONTEXTUAL = 0, 3, 4
# A Unicode noncharacter, used as a sentinel for all higher code points.
_LAST_POINT = 0xFFFF
_HANGUL_JAMO = range(0x1100, 0x1200)


def encodes_by_runs(config: dict) -> bool:
    """Check whether a tokenizer's JSON `config` uses CLIP-style splitting and marks the last token of each run."""
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and _MODEL.items() <= config["model"].items()
        and all(
            byte + RUN_END in config["model"]["vocab"] for byte in ByteLevel.alphabet()
        )
        and not any(token["normalized"] for token in config["added_tokens"])
    )


class RunSplitter:
    """Splits arrays of words into runs, caching each character's class and normalised form from the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._reserved = {
            " ",
            "'",
            *(
                token.content[:1]
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        }
        self._kinds = np.full(_LAST_POINT + 1, _UNSEEN, np.uint8)
        self._normal = np.zeros(_LAST_POINT + 1, "<u4")

    def _learn(self, code_point: int) -> None:
        character = chr(code_point)
        normalized = self._tokenizer.normalizer.normalize_str(character)
        category = unicodedata.category(character)
        may_compose = category.startswith(("M", "Cn")) or code_point in _HANGUL_JAMO
        if (
            may_compose
            or len(normalized) != 1
            or self._reserved & {character, normalized}
        ):
            self._kinds[code_point] = _CONTEXTUAL
        else:
            self._kinds[code_point] = len(
                self._tokenizer.pre_tokenizer.pre_tokenize_str("a" + 2 * normalized)
            )
            self._normal[code_point] = ord(normalized)

    def __call__(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the runs of all words and each word's offsets into them.

        A word yields no runs if it contains a context-dependent character, such as an accent, an apostrophe or the
        start of a special token. Those words must be split by the tokenizer itself.
        """
        codes, offsets = code_points(words)
        codes = np.minimum(codes, _LAST_POINT)
        for code_point in np.unique(codes[self._kinds[codes] == _UNSEEN]).tolist():
            self._learn(code_point)
        char_classes = self._kinds[codes]
        lengths = np.diff(offsets)
        is_splittable = (
            ragged.reduce_rows(np.maximum, char_classes, offsets) != _CONTEXTUAL
        )
        keep_mask = np.repeat(is_splittable, lengths)
        offsets = ragged.lengths_to_offsets(lengths * is_splittable)
        char_classes = char_classes[keep_mask]
        normalized = self._normal[codes[keep_mask]]
        bounds = ragged.run_offsets(
            char_classes, np.append(offsets, np.flatnonzero(char_classes == _DIGIT))
        )
        data = np.frombuffer(str(normalized, "utf-32-le").encode(), np.uint8)
        byte_offsets = ragged.lengths_to_offsets(
            np.uint8(1)
            + (normalized >= 0x80)
            + (normalized >= 0x800)
            + (normalized >= 0x10000)
        )
        return ragged.to_binaries(data, byte_offsets[bounds]).view(
            pa.string()
        ), np.searchsorted(bounds, offsets)
