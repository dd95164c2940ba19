"""Split a batch of texts into a flat array of words, with case-insensitive hashing of arbitrary spans."""

import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from roomair.llm.arrays import HASH_BASE, sizes_to_offsets, run_start_mask, mix_hash64

_GAP, _LETTER, _DIGIT, _SIGN = range(4)
_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
# Scripts written without spaces, where each character is treated as a word.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+"


class SpanHasher:
    """Hash any span of a sequence in constant time using polynomial prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.full(len(values), HASH_BASE).cumprod() * values, out=self._sums[1:]
        )
        self._unshift = np.full(len(values) + 1, _INVERSE_BASE).cumprod()

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix_hash64(
            (self._sums[stops] - self._sums[starts]) * self._unshift[starts]
        )


class Words:
    """The words (runs of letters, or numbers) in a batch of texts, ignoring case, punctuation and whitespace.

    Each word has a source text index in ``text``, a span from ``starts`` to ``stops``, and a 64-bit hash in ``hashes``.
    A number may contain single periods or commas between digits, and ends at a letter: "1,250.5kg" is two words.
    """

    def __init__(self, texts: pa.Array):
        class_table, lowercase_table = _character_tables()
        code_points = _code_points(" ".join([*texts.to_pylist(), ""]))
        char_classes = class_table.take(code_points)
        is_digit = char_classes == _DIGIT
        interior = code_points[1:-1]
        char_classes[1:-1][
            is_digit[:-2]
            & is_digit[2:]
            & ((interior == ord(".")) | (interior == ord(",")))
        ] = _DIGIT
        boundaries = np.flatnonzero(
            run_start_mask(char_classes) | (char_classes == _SIGN)
        )
        word_runs = np.flatnonzero(char_classes[boundaries] != _GAP)
        lowercased = lowercase_table.take(code_points)

        self.starts = boundaries[word_runs]
        self.stops = boundaries[word_runs + 1]
        self.offsets = np.searchsorted(
            self.starts, sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        )
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.hash_span = SpanHasher(lowercased)
        self.hashes = self.hash_span(self.starts, self.stops)
        self.is_number = is_digit[self.starts]
        self.is_capitalised = code_points[self.starts] != lowercased[self.starts]


def word_hashes(words: Iterable[str]) -> np.ndarray:
    """Return the hashes that ``Words`` assigns to the given words in any text."""
    return Words(pa.array([" ".join(words)])).hashes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the character class and lowercase lookup tables, indexed by code point."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = lowercase_table.tobytes().decode("utf-32-le", "surrogatepass")
    class_table = np.full(len(lowercase_table), _GAP, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"[\p{L}\p{M}]+"),
        (_DIGIT, r"\p{N}+"),
        (_SIGN, _UNSPACED),
    ):
        for run in regex.finditer(pattern, all_chars):
            class_table[run.start() : run.end()] = char_class
    for uppercase_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        lowercase_table[ord(uppercase_char)] = ord(uppercase_char.lower()[0])
    return class_table, lowercase_table
