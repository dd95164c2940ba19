"""Quality filters that reject short documents and documents with a high fraction of repeated content.

Each text is evaluated independently, so no shuffle is needed. Words are split on ASCII whitespace.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from roomair.functions.columns import first_matching_case
from roomair.llm.arrays import (
    HASH_BASE,
    expand_ranges,
    flatten_bytes,
    mix_hash64,
    to_struct_array,
)
from roomair.llm.workers import make_text_udf, sanitized_text

_SYMBOLS = list(b"#*$%&|<>")
_REPEAT_WINDOW = 3
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maximum fraction of characters in duplicate n-grams, by n-gram length; from Rae et al. (2021), table A1.
_NGRAM_RATIO_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the quality rules. A value exactly at a threshold passes."""

    min_words: int = 50
    repeat_word_percent: int = 50
    line_share: float = 0.20
    ngram_shares: Mapping[int, float] = field(default_factory=_NGRAM_RATIO_LIMITS.copy)
    # Ratios covering at most this many ``word_chars`` always pass: one repeated sentence can dominate a short text.
    tolerated_chars: int = 150


def evaluate_quality(
    documents: DataFrame, limits: QualityLimits | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``kept`` flag and first rejection ``reason``, if any.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in 3-word windows that occur more than once, including the first occurrence.
    * ``dup_line_share`` and ``dup_Ngram_share``: the fraction of characters in lines or word n-grams
      that occurred earlier in the text. Characters in overlapping n-grams are counted once.
    * ``base_failed``: the text is too short, or too many of its words are in repeated windows.

    Null or empty texts get 0 for every metric and are rejected as too short. Duplicate rows are preserved,
    and other columns are ignored. Memory usage scales with the longest text.
    """
    limits = limits or QualityLimits()
    metrics = col("measures")
    violations = _rule_violations(metrics, limits)
    reason = first_matching_case(violations)
    return documents.select(
        "doc_id", _quality_metrics(documents.sparkSession, limits).alias("measures")
    ).select(
        "doc_id",
        "measures.*",
        (violations["too_short"] | violations["repeated_words"]).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def drop_low_quality(
    documents: DataFrame, limits: QualityLimits | None = None
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    limits = limits or QualityLimits()
    return documents.filter(
        first_matching_case(
            _rule_violations(_quality_metrics(documents.sparkSession, limits), limits)
        ).isNull()
    )


def _rule_violations(metrics: Column, limits: QualityLimits) -> dict[str, Column]:
    def exceeds_limit(name: str, limit: float) -> Column:
        return (metrics[name] > limit) & (
            metrics[name] * metrics["word_chars"] > limits.tolerated_chars
        )

    return {
        "too_short": metrics["n_words"] < limits.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > limits.repeat_word_percent * metrics["n_words"],
        "repeated_lines": exceeds_limit("dup_line_share", limits.line_share),
        **{
            f"repeated_{n}grams": exceeds_limit(f"dup_{n}gram_share", max_ratio)
            for n, max_ratio in limits.ngram_shares.items()
        },
    }


def _quality_metrics(spark: SparkSession, limits: QualityLimits) -> Column:
    lengths = sorted(limits.ngram_shares)
    ratio_names = ["dup_line_share", *(f"dup_{n}gram_share" for n in lengths)]
    fields = [
        *(f"{name} long" for name in _COUNTS),
        *(f"{name} double" for name in ratio_names),
    ]
    return make_text_udf(
        spark, partial(measure_texts, lengths=lengths), ", ".join(fields)
    )(sanitized_text())


@dataclass(frozen=True)
class _Units:
    """Flattened words or lines from a batch of texts. Keys match only for identical units in the same text."""

    n_texts: int
    texts: np.ndarray
    keys: np.ndarray
    chars: np.ndarray

    @classmethod
    def of(cls, split_texts: pa.Array) -> "_Units":
        """Build units from the non-blank parts of split texts."""
        parts = split_texts.flatten()
        non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(parts)).to_numpy() > 0
        text_indices = split_texts.value_parent_indices().to_numpy()[non_blank]
        encoded = parts.filter(non_blank).dictionary_encode()
        codes = encoded.indices.to_numpy()
        return cls(
            len(split_texts),
            text_indices,
            mix_hash64(text_indices << 32 | codes),
            pc.utf8_length(encoded.dictionary).to_numpy()[codes],
        )

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.bincount(self.texts[selection], minlength=self.n_texts)

    def count_chars(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.bincount(
            self.texts[selection], self.chars[selection], self.n_texts
        ).astype(np.int64)


def measure_texts(texts: pa.Array, lengths: list[int]) -> pa.Array:
    """Compute quality metrics for each text, including a duplicate ratio for each n-gram length."""
    words = _Units.of(pc.ascii_split_whitespace(texts))
    lines = _Units.of(pc.split_pattern(texts, "\n"))
    data, offsets = flatten_bytes(texts)
    word_chars, (_, is_duplicate_line) = words.count_chars(), _flag_duplicates(
        lines.keys
    )
    ngrams = dict(_find_duplicate_ngrams(words.keys, max([_REPEAT_WINDOW, *lengths])))
    ngram_ratios = {
        f"dup_{n}gram_share": words.count_chars(_covered_positions(ngrams[n][1], n))
        / np.maximum(word_chars, 1)
        for n in lengths
    }
    return to_struct_array(
        n_words=words.count(),
        word_chars=word_chars,
        n_symbols=np.diff(
            np.searchsorted(
                np.flatnonzero(np.isin(data, _SYMBOLS, kind="sort")), offsets
            )
        ),
        n_dup_lines=lines.count(is_duplicate_line),
        n_repeat_words=words.count(
            _covered_positions(ngrams[_REPEAT_WINDOW][0], _REPEAT_WINDOW)
        ),
        dup_line_share=lines.count_chars(is_duplicate_line)
        / np.maximum(lines.count_chars(), 1),
        **ngram_ratios,
    )


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and occurrences after the first."""
    _, first_indices, inverse, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1, first_indices[inverse] < np.arange(len(keys))


def _find_duplicate_ngrams(
    keys: np.ndarray, max_length: int
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield start positions of duplicate n-grams for each length, with and without first occurrences.

    Each iteration extends a 64-bit rolling hash by one word. Only duplicate n-grams are extended,
    because any extension of a unique n-gram is also unique.
    """
    starts = np.arange(len(keys))
    hashes = np.zeros_like(keys)
    for length in range(1, max_length + 1):
        hashes = hashes * HASH_BASE + keys[starts + length - 1]
        is_repeated, seen_before = _flag_duplicates(hashes)
        yield length, (starts[is_repeated], starts[seen_before])
        can_extend = is_repeated & (starts + length < len(keys))
        starts = starts[can_extend]
        hashes = hashes[can_extend]


def _covered_positions(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct positions covered by the n-grams at ``starts``, which must be in ascending order."""
    return expand_ranges(
        starts, np.minimum(np.diff(starts, append=np.iinfo(np.int64).max), length)
    )
