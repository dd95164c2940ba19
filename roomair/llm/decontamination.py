"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Texts are normalised to templates, in which each number, name and unit is a typed placeholder (a slot).
Sliding windows over the document templates are hash-joined to those of the benchmark. A match counts
if its slots are substituted consistently: a value repeated in the item is also repeated in the document,
and distinct names stay distinct. Every window is also hashed with its original slot values, which
detects copies that were lowercased or consist mostly of numbers.

Only windows that pass a fixed-size Bloom filter are shuffled; the benchmark itself may be of any size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    shiftrightunsigned,
    struct,
    when,
)
from pyspark.sql.types import StructType

from roomair.llm.arrays import (
    expand_ranges,
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    mix_hash64,
)
from roomair.llm.corpus import document_key, to_keyed_rows
from roomair.llm.words import SpanHasher, Words, word_hashes
from roomair.llm.workers import iter_chunk_slices, ship_library, sanitized_text
from roomair.operators.keyed import join_on, exclude_keys
from roomair.session import materialize

# Word types. A slot's value is its word hash with the type in the two lowest bits.
_LITERAL, _NUMBER, _NAME, _UNIT = range(4)

# English numbers written as words.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
# Units of length, mass, volume, time and money: nouns with regular plurals, then irregular forms and symbols.
_UNIT_NOUNS = """millimetre millimeter centimetre centimeter metre meter kilometre kilometer yard mile milligram gram
    kilogram ounce pound ton tonne millilitre milliliter litre liter cup pint gallon second minute hour day week month
    year cent dollar euro rupee peso degree""".split()
_UNIT_OTHERS = "inch inches foot feet percent yen mm cm km ft mg kg lb lbs oz ml mph kph usd eur gbp".split()
# Symbols that count as units only immediately after a number.
_UNIT_LETTERS = "m g l s h min".split()
# Words that are capitalised because they start a sentence or a question, and are never treated as names.
_SENTENCE_OPENERS = """a after all an and are as at but by calculate can do does each every find for from given he her
    his how i if in is it of on she so that the their then there they this to was we what when where which who why with
    you""".split()

_WINDOWS_SCHEMA = "position long, width long, window long, filled boolean, pattern long, slots array<long>"


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching documents against benchmark items."""

    window_words: int = 10
    # An item shorter than a window needs at least this many words, and must match exactly and in full.
    min_item_words: int = 5
    # Bloom filter size in 64-bit words. An undersized filter increases shuffle volume but never drops a match.
    filter_words: int = 1 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, best-matching ``item_id`` and match counts.

    ``n_copied_windows`` counts exact matches, and ``n_reworked_windows`` counts template matches with
    different slot values. One matching window flags a document. The best item has the most windows, with
    ties broken by lowest id; a window shared by several items is attributed to the lowest id. A name is
    any capitalised word except a common sentence opener, and each slot holds one word.

    Null and empty texts never match, on either side. Rows with null or duplicate ids are evaluated on
    their own text, and all are returned. Other columns are ignored. Memory scales with the longest text.
    """
    joined_df = join_on(
        documents.select(document_key()),
        _find_best_matches(documents, benchmark, config),
        ["key"],
        "left",
    )
    return joined_df.select(
        "key.doc_id",
        isnotnull("best").alias("contaminated"),
        "best.item_id",
        *(
            coalesce(f"best.{name}", lit(0)).alias(f"n_{name}_windows")
            for name in ("copied", "reworked")
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    return exclude_keys(
        to_keyed_rows(documents),
        _find_best_matches(documents, benchmark, config),
        ["key"],
    ).select("row.*")


def _find_best_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return the ``key`` and ``best`` match of each contaminated document."""
    spark = documents.sparkSession
    width = config.window_words
    ship_library(spark)

    def iter_item_windows(templates: _Templates) -> Iterator[pa.RecordBatch]:
        yield from templates.windows(width)
        for short_width in range(config.min_item_words, width):
            yield templates.filled_windows(
                templates.whole_texts(short_width), short_width
            )

    items_df = _extract_windows(
        benchmark.select("item_id", sanitized_text()), iter_item_windows
    )
    # Deduplicate windows so that boilerplate shared by many items does not cause join fan-out.
    first_item = F.min(struct("item_id", "position", "slots")).alias("item")
    items_df = materialize(
        items_df.groupBy("window", "width", "pattern").agg(first_item),
        "benchmark-windows",
    )
    short_widths = (
        items_df.filter(col("width") < width).agg(collect_set("width")).first()[0]
    )
    bloom_broadcast = spark.sparkContext.broadcast(
        _BloomFilter.of(items_df, config.filter_words)
    )

    def iter_candidate_windows(templates: _Templates) -> Iterator[pa.RecordBatch]:
        yield from templates.windows(width, bloom_broadcast.value)
        for short_width in short_widths:
            yield templates.filled_windows(
                templates.starts(short_width), short_width, bloom_broadcast.value
            )

    candidates_df = _extract_windows(
        documents.select(document_key(), sanitized_text()), iter_candidate_windows
    )
    matches_df = candidates_df.drop("width", "pattern").join(
        items_df.select("window", "item"), "window"
    )
    scores_df = (
        _score_alignments(matches_df)
        .groupBy("key", "item_id")
        .agg(*(F.sum(n).alias(n) for n in ("copied", "reworked")))
    )
    sort_key = struct(
        -col("copied") - col("reworked"),
        -col("copied"),
        "item_id",
        "copied",
        "reworked",
    )
    return (
        scores_df.filter("copied + reworked > 0")
        .groupBy("key")
        .agg(F.min(sort_key).alias("best"))
    )


def _score_alignments(matches_df: DataFrame) -> DataFrame:
    """Count the ``copied`` and ``reworked`` windows for each alignment of an item with a document.

    An alignment is bounded by the item's window count, and a document may match the same item with
    several different substitutions.
    """
    slots_changed = col("slots") != col("item.slots")
    slot_pairs_df = matches_df.select(
        "key",
        "item.item_id",
        (col("position") - col("item.position")).alias("shift"),
        "filled",
        slots_changed.alias("changed"),
        posexplode_outer(
            arrays_zip(col("item.slots").alias("old"), col("slots").alias("new"))
        ),
    )
    is_first_slot = coalesce("pos", lit(0)) == 0
    alignments_df = slot_pairs_df.groupBy("key", "item_id", "shift").agg(
        count_if(is_first_slot & col("filled")).alias("copied"),
        count_if(is_first_slot & col("changed")).alias("reworked"),
        collect_set("col").alias("fillings"),
    )
    substitutions = col("fillings")
    name_substitutions = F.filter(
        substitutions, lambda pair: pair["old"].bitwiseAND(3) == _NAME
    )
    is_consistent = _all_distinct(substitutions["old"]) & _all_distinct(
        name_substitutions["new"]
    )
    return alignments_df.withColumn(
        "reworked", when(is_consistent, col("reworked")).otherwise(0)
    )


def _all_distinct(values: Column) -> Column:
    return F.size(array_distinct(values)) == F.size(values)


def _extract_windows(
    df: DataFrame, window_fn: Callable[["_Templates"], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Extract windows from each row's text with ``window_fn``, keyed by the row's first column."""
    key_field = df.schema[0]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                windows = pa.concat_batches(
                    list(window_fn(_Templates(batch["text"][chunk])))
                )
                yield windows.set_column(
                    0, key_field.name, batch[key_field.name][chunk].take(windows["row"])
                )

    return df.mapInArrow(
        process_batches, StructType([key_field, *StructType.fromDDL(_WINDOWS_SCHEMA)])
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter of 64-bit hashes. Each hash sets three bits in one word; false positives are possible."""

    words: np.ndarray
    _BIT_FIELDS = (0, 6, 12)
    _WORD_FIELD = 18

    @classmethod
    def of(cls, windows_df: DataFrame, size: int) -> "_BloomFilter":
        """Build the filter with an aggregation that collects at most ``size`` rows."""
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(window, {field}) & 63))"
            for field in cls._BIT_FIELDS
        )
        word_index = (shiftrightunsigned("window", cls._WORD_FIELD) % size).alias(
            "word"
        )
        nonzero_words = (
            windows_df.groupBy(word_index)
            .agg(bit_or(expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indexes of the hashes that may be in the set."""
        words = self.words[(hashes >> self._WORD_FIELD) % len(self.words)]
        candidates = np.flatnonzero(words)
        for field in self._BIT_FIELDS:
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> field & 63) & 1 == 1
            ]
        return candidates


class _Templates:
    """A batch of tokenised texts, with each word classified as a literal or a typed slot."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words(texts)
        word_types = _classify_words(words)
        slots = np.flatnonzero(word_types)
        self._values = (words.hashes[slots] << 2 | word_types[slots]).view(np.int64)
        self._slots_before = sizes_to_offsets(word_types > 0)
        self._hash_filled = SpanHasher(words.hashes)
        self._hash_template = SpanHasher(
            np.where(word_types > 0, mix_hash64(word_types), words.hashes)
        )
        self._hash_pattern = SpanHasher(
            mix_hash64(_previous_occurrence_distances(self._values, words.text[slots]))
        )

    def starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        text_ids = self._words.text
        return np.flatnonzero(
            text_ids[: max(len(text_ids) - width + 1, 0)] == text_ids[width - 1 :]
        )

    def whole_texts(self, width: int) -> np.ndarray:
        """Return the start index of every text with exactly ``width`` words."""
        return self._words.offsets[:-1][np.diff(self._words.offsets) == width]

    def windows(
        self, width: int, bloom_filter: _BloomFilter | None = None
    ) -> Sequence[pa.RecordBatch]:
        """Return all exact-match windows, plus templates for those that have slots and are at least half literal.

        With fewer literals a template would match any table or list of names.
        """
        starts = self.starts(width)
        n_slots = self._slots_before[starts + width] - self._slots_before[starts]
        template_starts = starts[(n_slots > 0) & (2 * n_slots <= width)]
        return self.filled_windows(starts, width, bloom_filter), self._rows(
            template_starts, width, False, bloom_filter
        )

    def filled_windows(
        self, starts: np.ndarray, width: int, bloom_filter: _BloomFilter | None = None
    ) -> pa.RecordBatch:
        """Return the exact-match windows at the given start indexes."""
        return self._rows(starts, width, True, bloom_filter)

    def _rows(
        self,
        starts: np.ndarray,
        width: int,
        filled: bool,
        bloom_filter: _BloomFilter | None,
    ) -> pa.RecordBatch:
        hashes = (self._hash_filled if filled else self._hash_template)(
            starts, starts + width
        )
        if bloom_filter:
            candidates = bloom_filter.possible(hashes)
            starts = starts[candidates]
            hashes = hashes[candidates]
        rows = self._words.text[starts]
        slot_starts = self._slots_before[starts]
        slot_ends = self._slots_before[starts if filled else starts + width]
        return pa.record_batch(
            {
                "row": rows,
                "position": starts - self._words.offsets[rows],
                "width": np.full(len(rows), width),
                "window": hashes.view(np.int64),
                "filled": np.full(len(rows), filled),
                "pattern": self._hash_pattern(slot_starts, slot_ends).view(np.int64),
                "slots": to_list_array(
                    self._values[expand_ranges(slot_starts, slot_ends - slot_starts)],
                    sizes_to_offsets(slot_ends - slot_starts),
                ),
            }
        )


def _previous_occurrence_distances(
    values: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the distance in slots to each value's previous occurrence in its text, or 0 if there is none.

    Consistent substitutions preserve these distances.
    """
    order = np.argsort(values, kind="stable")
    distances = np.zeros(len(values), np.int64)
    distances[order] = np.diff(order, prepend=0) * ~(
        run_start_mask(values[order]) | run_start_mask(text_ids[order])
    )
    return distances


def _classify_words(words: Words) -> np.ndarray:
    lookup_hashes, lookup_types, unit_letter_hashes = _build_word_lookups()
    word_types = np.select(
        [words.is_number, words.is_capitalised], [_NUMBER, _NAME], _LITERAL
    ).astype(np.uint8)
    lookup_indexes = pc.index_in(words.hashes, lookup_hashes).fill_null(-1).to_numpy()
    word_types[lookup_indexes >= 0] = lookup_types[lookup_indexes[lookup_indexes >= 0]]
    after_number = np.flatnonzero(words.is_number[:-1] & (np.diff(words.text) == 0)) + 1
    word_types[
        after_number[np.isin(words.hashes[after_number], unit_letter_hashes)]
    ] = _UNIT
    return word_types


@cache
def _build_word_lookups() -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the hashes and types of the predefined words, and the hashes of the unit letters."""
    units = [*_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS), *_UNIT_OTHERS]
    word_types = dict.fromkeys(_NUMBER_WORDS, _NUMBER) | dict.fromkeys(units, _UNIT)
    word_types |= dict.fromkeys(_SENTENCE_OPENERS, _LITERAL)
    return (
        pa.array(word_hashes(word_types)),
        np.array(list(word_types.values())),
        word_hashes(_UNIT_LETTERS),
    )
