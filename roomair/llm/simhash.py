"""Near-duplicate detection using SimHash and a meet-in-the-middle search.

Two fingerprints within a given Hamming distance share a bit-flipped variant within half that distance of both.
Each distinct fingerprint emits these variants, and one shuffle on the variant co-locates every matching pair.
The number of fingerprints per variant is bounded by the number of variants per fingerprint (65 at distance 2),
so there are no hot keys, regardless of how many duplicates the corpus contains.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roomair.llm.corpus import document_key, to_keyed_rows
from roomair.llm.workers import make_text_udf, sanitized_text
from roomair.operators.graphs import connected_components
from roomair.operators.keyed import join_on, top_n_per_key
from roomair.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes, counting duplicates.

    A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than a shingle is treated as
    a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little"), "little"
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    unsigned_hashes = [
        fingerprint(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(np.array(unsigned_hashes, np.uint64).view(np.int64))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct edges ``a < b`` sufficient to connect all ``fingerprint`` values within ``max_distance``.

    Fingerprints that share a variant are paired only with the one nearest to it, rather than all-to-all.
    That fingerprint is within range of both ends of any matching pair in the group, so connectivity is preserved.
    """
    max_flips = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(max_flips + 1)
        for bits in combinations(range(64), n_flips)
    ]
    flip_mask = explode(lit(np.array(flip_masks, np.uint64).view(np.int64)))
    # The explode multiplies the row count, so Spark must not size these partitions by their input bytes.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fingerprints = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, xxhash64("fingerprint"))
    )
    variant_window = Window.partitionBy("variant").orderBy(bit_count("flip"), "flip")
    return (
        distinct_fingerprints.withColumn("flip", flip_mask)
        .selectExpr("fingerprint ^ flip AS variant", "flip")
        .withColumn("nearest", first("flip").over(variant_window))
        .selectExpr("variant ^ flip AS one", "variant ^ nearest AS other")
        .filter(expr("bit_count(one ^ other)").between(1, max_distance))
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
        .distinct()
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (the minimum fingerprint in its connected component)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative")
    fingerprint_udf = make_text_udf(
        documents.sparkSession,
        partial(_fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprints = materialize(
        documents.select(
            document_key(), fingerprint_udf(sanitized_text()).alias("fingerprint")
        ),
        "fingerprints",
    )
    components = connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    return join_on(fingerprints, components, ["fingerprint"], "left").select(
        "key", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ID in its connected component).

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Null and empty texts have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved. The minimum skips null IDs,
    so ``component_id`` is null only if every ID in the group is null. Other columns are ignored.
    """
    assignments = _assign_groups(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "group"
    )
    component_ids = assignments.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_on(assignments, component_ids, ["group"]).drop("group")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the lowest ``doc_id``, with all columns unchanged.

    Null IDs sort last. Ties are broken by text hash and then by full-row hash, so the result is deterministic.
    """
    sort_key = struct(isnull("key.doc_id"), col("key"))
    groups = _assign_groups(documents, shingle_words, max_distance).groupBy("group")
    representatives = to_keyed_rows(documents).join(
        groups.agg(F.min(sort_key)["key"].alias("key")), "key", "left_semi"
    )
    return top_n_per_key(
        representatives, ["key"], [xxhash64(to_json("row"))], 1, "position"
    ).select("row.*")
