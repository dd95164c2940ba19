"""Exact deduplication of long substrings across a corpus, using suffix arrays.

Documents are hash-partitioned into shards of roughly equal size. Each shard's suffix array and common
prefixes identify its local repeats. Merging every pair of shards would be quadratic, so only suffixes that
could match are co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings, so equal windows have
   equal anchors. Consecutive windows with the same anchor form a *segment*.
2. One of the shards containing an anchor is chosen as its *host*, and the others send their segments to it.
3. The host looks up these remote segments (``visitors``) in its suffix array by binary search. It builds a
   second suffix array over those without a full match, and merges that with its own in the same way.
4. Repeated windows are sent back to their source shards, which remove them from the documents.

A skewed anchor with too many segments for one host is split across several. Each host then emits one 128-bit
digest per distinct string, and matching digests identify repeats across hosts.

Rows with the same ID and text would all hash to one shard, so only one representative row is sent.

The texts are shuffled once, and all four steps reuse that shuffle. Every step is deterministic.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from roomair.llm.arrays import (
    HASH_BASE,
    to_binary_array,
    expand_ranges,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    mix_hash64,
    to_struct_array,
)
from roomair.llm.corpus import document_key
from roomair.llm.suffix_arrays import Suffixes, WindowIndex
from roomair.llm.workers import retain_freed_memory, ship_library
from roomair.operators.keyed import join_on
from roomair.session import frozen, materialize

_MAX_SEGMENT_LENGTH = 1024
_ROW_OVERHEAD_BYTES = 16
_SEGMENTS_SCHEMA = "anchor long, shard int, start int, windows int"
_REMOTE_SEGMENTS_SCHEMA = (
    "host int, shard int, start int, divided boolean, content binary"
)
_FINDINGS_SCHEMA = "shard int, start int, windows int, repeated boolean, digest binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 17,
    segments_per_host: int = 512,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 offsets, and the ``kept`` bytes,
    which may contain partial characters. All occurrences are removed, including the first. Occurrences may
    overlap or be in the same document, but never cross document boundaries.

    Each row is a separate document regardless of its ID: duplicate rows count as repeats, and all are returned.
    Null text is treated as empty, and other columns are ignored. A document is never split, and a task needs
    about 100 bytes of memory per byte of its largest shard. ``shard_bytes`` and ``segments_per_host`` only
    tune performance and do not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    ship_library(documents.sparkSession)
    content = coalesce(col("text").cast("binary"), lit(b"")).alias("content")
    keyed_rows = documents.select(document_key(), content)
    total_bytes, duplicate_keys = _get_size_and_duplicate_keys(keyed_rows)
    unique_rows, duplicate_rows = (
        join_on(keyed_rows, duplicate_keys, ["key"], how).select(
            "key.doc_id", "content"
        )
        for how in ("left_anti", "left_semi")
    )
    representatives = duplicate_rows.distinct().withColumn("stand_in", lit(True))
    distinct_rows = unique_rows.withColumn("stand_in", lit(False)).union(
        representatives
    )
    n_shards = total_bytes // shard_bytes + 1
    shard = coalesce(
        pmod(xxhash64("doc_id", "content"), lit(n_shards)).cast("int"), lit(0)
    )

    def group_by_shard() -> GroupedData:
        return distinct_rows.withColumn("shard", shard).groupBy("shard")

    def apply_cogrouped(func: Callable, grouped: GroupedData, schema: str) -> DataFrame:
        return (
            group_by_shard()
            .cogroup(grouped)
            .applyInArrow(partial(func, width=min_bytes), schema)
        )

    def list_shard_segments(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _list_segments(key, rows, min_bytes)

    routes = _route_segments(
        group_by_shard().applyInArrow(list_shard_segments, _SEGMENTS_SCHEMA),
        n_shards,
        segments_per_host,
    )
    remote_segments = apply_cogrouped(
        _extract_routed_segments, routes.groupBy("shard"), _REMOTE_SEGMENTS_SCHEMA
    )
    findings = apply_cogrouped(
        _find_shard_repeats, remote_segments.groupBy("host"), _FINDINGS_SCHEMA
    )
    deduplicated = apply_cogrouped(
        _remove_shard_repeats,
        _select_repeated_windows(findings).groupBy("shard"),
        _RESULT_SCHEMA,
    )
    return deduplicated.unionByName(
        _remove_duplicate_row_text(duplicate_rows, min_bytes)
    )


def _get_size_and_duplicate_keys(keyed_rows: DataFrame) -> tuple[int, DataFrame]:
    """Return the total size of the distinct rows in bytes, including overhead, and each duplicate ``key``."""
    counts = keyed_rows.groupBy("key").agg(
        count("*").alias("copies"), F.max(length("content")).alias("size")
    )
    with frozen(counts) as key_stats:
        total_bytes = (
            key_stats.agg(F.sum(col("size") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        return total_bytes, materialize(
            key_stats.filter("copies > 1").select("key"), "repeated-rows"
        )


def _remove_duplicate_row_text(duplicate_rows: DataFrame, width: int) -> DataFrame:
    """Build the result for duplicate rows, where every window is repeated by definition."""
    size = length("content").cast("long")
    full_span = struct(lit(0).cast("long").alias("start"), size.alias("stop"))
    return duplicate_rows.select(
        "doc_id",
        size.alias("n_bytes"),
        when(size >= width, array(full_span)).otherwise(array()).alias("spans"),
        when(size >= width, lit(b"")).otherwise(col("content")).alias("kept"),
    )


def _route_segments(
    segments: DataFrame, n_shards: int, segments_per_host: int
) -> DataFrame:
    """Return the segments to send, each with its ``host`` and whether its anchor is ``divided`` across hosts."""
    # Both sides of the join read all columns of the same shuffle, so the segments are computed only once.
    segments = segments.repartition("shard")
    # The shard with the lowest rank is the host. A rank has a hash in its high bits and the shard ID in its low bits.
    host_rank = shiftleft(F.hash(*segments.columns).cast("long"), 32) + col("shard")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(
            count("*").alias("size"),
            F.min(host_rank).alias("least"),
            F.max(host_rank).alias("greatest"),
        )
        .filter("least != greatest")
        .select(
            "anchor",
            pmod("least", lit(1 << 32)).alias("holder"),
            ceil(col("size") / segments_per_host).alias("hosts"),
        )
    )
    host = (col("holder") + pmod(F.hash("shard", "start"), col("hosts"))) % n_shards
    return (
        join_on(segments, shared_anchors, ["anchor"])
        .select(
            "shard",
            "start",
            "windows",
            host.cast("int").alias("host"),
            (col("hosts") > 1).alias("divided"),
        )
        .filter("divided OR host != shard")
    )


def _select_repeated_windows(findings: DataFrame) -> DataFrame:
    """Select windows that a host flagged as repeated, or whose digest was reported by multiple hosts."""
    # Each digest has at most one row per host. Null digests are salted by position to avoid skew.
    digest_window = Window.partitionBy(
        "digest", when(isnull("digest"), F.hash("shard", "start"))
    )
    with_host_counts = findings.withColumn("hosts", count("digest").over(digest_window))
    return with_host_counts.filter("repeated OR hosts > 1").select(
        "shard", "start", "windows"
    )


@dataclass(frozen=True)
class _TextBuffer:
    """Concatenated byte strings and their offsets."""

    data: np.ndarray
    offsets: np.ndarray

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the positions whose window does not cross a text boundary."""
        tail_lengths = np.minimum(np.diff(self.offsets), width - 1)
        in_bounds = np.ones(len(self.data), bool)
        in_bounds[expand_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        return in_bounds

    def owners(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each buffer position to its text index and its offset within that text."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, positions - self.offsets[text_indices]


def _list_segments(key: tuple, documents: pa.Table, width: int) -> pa.Table:
    """Step 1: list the anchors and positions of a shard's segments, without their content."""
    _, texts = _build_shard_buffer(documents)
    anchors = _compute_anchors(texts.data, width)
    in_bounds = texts.fits(width)[: len(anchors)]
    is_segment_start = run_start_mask(anchors) | run_start_mask(in_bounds)
    is_segment_start[::_MAX_SEGMENT_LENGTH] = True
    starts = np.flatnonzero(is_segment_start)
    sizes = np.diff(starts, append=len(is_segment_start))
    is_valid = in_bounds[starts]
    segments = _build_window_runs_table(
        key[0].as_py(), starts[is_valid], sizes[is_valid]
    )
    return segments.add_column(
        0, "anchor", pa.array(anchors[starts[is_valid]].view(np.int64))
    )


def _extract_routed_segments(
    documents: pa.Table, routes: pa.Table, width: int
) -> pa.Table:
    """Step 2: extract the bytes of each segment routed to a host."""
    _, texts = _build_shard_buffer(documents)
    data = texts.data.tobytes()
    spans = (routes[name].to_numpy().tolist() for name in ("start", "windows"))
    content = pa.array(
        [data[start : start + n + width - 1] for start, n in zip(*spans, strict=True)],
        pa.binary(),
    )
    return routes.select(["host", "shard", "start", "divided"]).append_column(
        "content", content
    )


def _find_shard_repeats(
    key: tuple, documents: pa.Table, visitors: pa.Table, width: int
) -> pa.Table:
    """Step 3: find repeats within a shard, among the remote segments it receives, and between the two."""
    _, local_texts = _build_shard_buffer(documents)
    local_index = WindowIndex.build(local_texts.data, local_texts.fits(width), width)
    match_starts = _find_full_matches(visitors, local_index, local_texts)
    remote = _RemoteSegmentIndex(visitors.filter(match_starts < 0), width)
    full_matches = visitors.filter(match_starts >= 0)

    # All segments of a split anchor are routed, including the host's own, so exclude them to avoid self-matches.
    local_matches = np.where(remote.divided, -1, local_index.find(remote.index))
    local_repeated = local_index.counts > 1
    local_repeated[local_matches[local_matches >= 0]] = True
    remote_repeated = remote.repeated | (local_matches >= 0)

    n_matched_windows = pc.binary_length(full_matches["content"]).to_numpy() - width + 1
    repeat_mask = local_index.positions_of(local_repeated)
    repeat_mask[expand_ranges(match_starts[match_starts >= 0], n_matched_windows)] = (
        True
    )
    local_runs = _build_window_runs_table(key[0].as_py(), *_true_runs(repeat_mask))
    remote_runs = _build_window_runs_table(
        full_matches["shard"].to_numpy(),
        full_matches["start"].to_numpy(),
        n_matched_windows,
    )
    return pa.concat_tables(
        [
            _build_findings_table(local_runs),
            _build_findings_table(remote_runs),
            *remote.findings(remote_repeated),
        ]
    )


def _find_full_matches(
    visitors: pa.Table, local_index: WindowIndex, texts: _TextBuffer
) -> np.ndarray:
    """Return the local position of each remote segment's first window if the whole segment matches there, else -1."""
    contents = visitors["content"].combine_chunks()
    data, offsets = flatten_bytes(contents)
    string_ids = local_index.search(
        Suffixes(data, local_index.suffixes.width), offsets[:-1]
    )
    candidate_rows = np.flatnonzero((string_ids >= 0) & ~visitors["divided"].to_numpy())
    starts = local_index.examples[string_ids[candidate_rows]]
    ends = texts.offsets[texts.owners(starts)[0] + 1]
    is_full_match = map(
        texts.data.tobytes().startswith,
        contents.take(candidate_rows).to_pylist(),
        starts.tolist(),
        ends.tolist(),
    )
    match_starts = np.full(len(contents), -1)
    match_starts[candidate_rows] = np.where(list(is_full_match), starts, -1)
    return match_starts


def _remove_shard_repeats(
    documents: pa.Table, repeats: pa.Table, width: int
) -> pa.Table:
    """Step 4: merge a shard's repeated windows into spans and remove them from its documents."""
    sorted_docs, texts = _build_shard_buffer(documents)
    repeats = repeats.sort_by("start")
    starts = repeats["start"].to_numpy().astype(np.int64)
    max_ends = np.maximum.accumulate(starts + repeats["windows"].to_numpy() + width - 1)
    doc_indices, local_starts = texts.owners(starts)
    is_span_start = run_start_mask(doc_indices)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    doc_indices = doc_indices[is_span_start]
    local_starts = local_starts[is_span_start]
    sizes = max_ends[np.roll(is_span_start, -1)] - starts[is_span_start]

    span_offsets = sizes_to_offsets(
        np.bincount(doc_indices, minlength=len(sorted_docs))
    )
    remaining_bytes = np.delete(texts.data, expand_ranges(starts[is_span_start], sizes))
    result = pa.table(
        {
            "doc_id": sorted_docs["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "spans": to_list_array(
                to_struct_array(start=local_starts, stop=local_starts + sizes),
                span_offsets,
            ),
            "kept": to_binary_array(
                remaining_bytes, texts.offsets - sizes_to_offsets(sizes)[span_offsets]
            ),
        }
    )
    return result.filter(~sorted_docs["stand_in"].to_numpy())


class _RemoteSegmentIndex:
    """Index of the segments routed to one host, deduplicated by content."""

    def __init__(self, visitors: pa.Table, width: int):
        encoded = visitors["content"].combine_chunks().dictionary_encode()
        self.contents = encoded.indices.to_numpy()
        self.shards = visitors["shard"].to_numpy()
        self.starts = visitors["start"].to_numpy()
        self.texts = _TextBuffer(*flatten_bytes(encoded.dictionary))
        self.index = WindowIndex.build(self.texts.data, self.texts.fits(width), width)
        # For each distinct string, record one segment containing it, its offset there, and whether its anchor is split.
        example_content_ids, self.example_starts = self.texts.owners(
            self.index.examples
        )
        self.example_rows = np.unique(self.contents, return_index=True)[1][
            example_content_ids
        ]
        self.divided = visitors["divided"].to_numpy()[self.example_rows]
        self.repeated = (self.index.counts > 1) | (np.bincount(self.contents) > 1)[
            example_content_ids
        ]

    def findings(self, is_repeated: np.ndarray) -> Iterator[pa.Table]:
        """Yield findings for the segments' source shards, given a mask of the distinct strings that are repeated."""
        starts, sizes = _true_runs(self.index.positions_of(is_repeated))
        content_ids, local_starts = self.texts.owners(starts)
        first_runs = np.searchsorted(content_ids, self.contents)
        n_runs = np.searchsorted(content_ids, self.contents, "right") - first_runs
        runs = expand_ranges(first_runs, n_runs)
        rows = np.repeat(np.arange(len(n_runs)), n_runs)
        yield _build_findings_table(
            _build_window_runs_table(
                self.shards[rows], self.starts[rows] + local_starts[runs], sizes[runs]
            )
        )
        yield self._digests(is_repeated)

    def _digests(self, is_repeated: np.ndarray) -> pa.Table:
        string_ids = np.flatnonzero(self.divided)
        rows = self.example_rows[string_ids]
        data = memoryview(self.texts.data)
        digests = [
            hashlib.blake2b(
                data[start : start + self.index.suffixes.width], digest_size=16
            ).digest()
            for start in self.index.examples[string_ids].tolist()
        ]
        windows = _build_window_runs_table(
            self.shards[rows], self.starts[rows] + self.example_starts[string_ids], 1
        )
        return _build_findings_table(windows, is_repeated[string_ids], digests)


def _build_shard_buffer(documents: pa.Table) -> tuple[pa.Table, _TextBuffer]:
    """Return a shard's rows and text buffer, sorted so that positions are stable across steps and task retries."""
    retain_freed_memory()
    sorted_docs = documents.sort_by([("doc_id", "ascending"), ("content", "ascending")])
    return sorted_docs, _TextBuffer(
        *flatten_bytes(sorted_docs["content"].combine_chunks())
    )


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``data``, compute the minimum hash over its substrings of about a third of its width."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    hashes = mix_hash64(Suffixes(data).words[: len(data) - 7])
    ngram_size = 8
    while 4 * ngram_size <= width:
        hashes = hashes[:-ngram_size] * (HASH_BASE + ngram_size) + hashes[ngram_size:]
        ngram_size = 2 * ngram_size
    n_candidates = width - ngram_size + 1
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def _build_window_runs_table(
    shard: np.ndarray | int, start: np.ndarray, n_windows: np.ndarray | int
) -> pa.Table:
    columns = [
        column.astype(np.int32)
        for column in np.broadcast_arrays(shard, start, n_windows)
    ]
    return pa.table(columns, names=["shard", "start", "windows"])


def _build_findings_table(
    runs: pa.Table,
    is_repeated: np.ndarray | bool = True,
    digests: list[bytes] | None = None,
) -> pa.Table:
    digest_array = (
        pa.nulls(len(runs), pa.binary())
        if digests is None
        else pa.array(digests, pa.binary())
    )
    return runs.append_column(
        "repeated", pa.array(np.full(len(runs), is_repeated))
    ).append_column("digest", digest_array)
