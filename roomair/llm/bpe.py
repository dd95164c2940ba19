"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical bitmap of ranks.

Both operations are row-wise and need no shuffle. The vocabulary is broadcast, as its size is independent
of the corpus. Each worker merges a distinct pre-token only once, subject to the capacity of its cache.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, sha2, size

from roomair.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    concat_lists,
    to_list_array,
    pack_int32_lists,
    run_starts,
)
from roomair.llm.pre_tokens import SPLIT_PATTERN, CachedWordEncoder, split_pre_tokens
from roomair.llm.workers import iter_chunk_slices, ship_library, sanitized_text

# Larger chunks have fewer distinct pre-tokens per byte and more merges per rank bucket.
_CHUNK_BYTES = 6 << 20
_ROWS_PER_BATCH = 256


class RankQueue:
    """Priority queue of positions, with one bucket per rank and a hierarchical bitmap of non-empty buckets.

    Each bit in the lowest level tracks a bucket. Each bit in a higher level tracks a 64-bit word in the level below.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-n_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(),
            pairwise([*starts.tolist(), len(ranks)]),
            strict=True,
        ):
            if rank not in self._buckets:
                self._buckets[rank], index = [], rank
                for words in self._levels:
                    index, bit = divmod(index, 64)
                    words[index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its sorted positions, following the first set bit at each level."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))


class Vocabulary:
    """BPE vocabulary of byte strings indexed by rank. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = regex.compile(pattern)
        # The highest rank plus one is also the sentinel for "no token" and "no merge".
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens_by_rank.get, range(self.size)), pa.binary())
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        } | {np.iinfo(np.int64).max: self.size}
        self._pairs = np.array(sorted(merges))
        self._pair_ranks = np.array(
            [merges[pair] for pair in self._pairs.tolist()], np.int32
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file, where each line contains a base64-encoded token and its rank."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            ),
            pattern,
        )

    def merge_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        """Return the merge rank of each token pair, or ``size`` if the pair cannot be merged."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self.size
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Pre-tokens that are already in the vocabulary skip merging."""
        # Word boundaries are only known for the default pattern. Custom patterns must run on the full text.
        return (
            self._memory.encode(texts)
            if self.pattern.pattern == SPLIT_PATTERN
            else self._merge_texts(texts)
        )

    @cached_property
    def _memory(self) -> CachedWordEncoder:
        token_lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        return CachedWordEncoder(self._merge_parts, token_lengths)

    def _merge_parts(self, parts: pa.Array) -> np.ndarray:
        return self._merge_texts(parts).flatten().to_numpy()

    def _merge_texts(self, texts: pa.Array) -> pa.Array:
        pre_token_lists = split_pre_tokens(texts, self.pattern)
        pre_tokens = pre_token_lists.flatten().cast(pa.binary()).dictionary_encode()
        ids = _Symbols(self, pre_tokens.dictionary).merged()
        return concat_lists(
            ids.take(pre_tokens.indices), pre_token_lists.offsets.to_numpy()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Raises ``IndexError`` for out-of-vocabulary ids."""
        ids, offsets = flatten_lists(token_ids)
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise IndexError("Some token ids are not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return to_binary_array(data, token_offsets[offsets])


class _Symbols:
    """A batch of pre-tokens stored as one doubly linked list of tokens, separated by a sentinel that never merges."""

    def __init__(self, vocabulary: Vocabulary, pre_tokens: pa.Array):
        self.vocabulary = vocabulary
        self.nothing = vocabulary.size
        data, offsets = flatten_bytes(pre_tokens)
        self.token = np.insert(vocabulary.byte_ranks[data], offsets, self.nothing)
        self.borders = offsets + np.arange(len(offsets))

        exact_match_ids = (
            pc.index_in(pre_tokens, vocabulary.tokens).fill_null(-1).to_numpy()
        )
        self.token[:-1][
            np.repeat(exact_match_ids >= 0, np.diff(self.borders))
        ] = self.nothing
        self.token[self.borders[:-1][exact_match_ids >= 0] + 1] = exact_match_ids[
            exact_match_ids >= 0
        ]

        positions = np.arange(len(self.token), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        # Merge rank of each symbol with its successor. A queue entry with any other rank is stale.
        self.pending = np.full_like(self.token, self.nothing)
        self.queue = RankQueue(vocabulary.size)
        self._offer(
            positions[:-1], vocabulary.merge_ranks(self.token[:-1], self.token[1:])
        )

    def merged(self) -> pa.Array:
        """Apply all merges, lowest rank first and leftmost first on ties, and return each pre-token's ids."""
        while self.queue:
            rank, positions = self.queue.pop()
            positions = positions[self.pending[positions] == rank]
            if len(positions):
                self._merge(rank, positions)
        is_token = self.token != self.nothing
        return to_list_array(self.token[is_token], np.cumsum(is_token)[self.borders])

    def _offer(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.pending[positions] = ranks
        is_mergeable = ranks != self.nothing
        self.queue.push(ranks[is_mergeable], positions[is_mergeable])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Apply a bucket's merges in one vectorized step, equivalent to merging sequentially from left to right."""
        left = self._without_overlaps(positions)
        right = self.after[left]
        prev_pos = self.before[left]
        next_pos = self.after[right]
        prev_tokens = self.token[prev_pos]
        adjacent = np.flatnonzero(prev_pos[1:] == right[:-1])
        prev_pos[adjacent + 1], prev_tokens[adjacent + 1] = left[adjacent], rank
        prev_ranks = self.vocabulary.merge_ranks(prev_tokens, rank)
        next_ranks = self.vocabulary.merge_ranks(rank, self.token[next_pos])

        # If a merge enables a lower-rank merge, that one must run next, so the remaining merges are requeued.
        preempting = np.flatnonzero(np.minimum(prev_ranks, next_ranks) < rank)
        to_apply = slice(preempting[0] + 1 if len(preempting) else None)
        if len(preempting):
            self.queue.push(np.full(len(positions), rank), positions)

        left = left[to_apply]
        right = right[to_apply]
        next_pos = next_pos[to_apply]
        self.token[left], self.after[left], self.before[next_pos] = rank, next_pos, left
        self.token[right] = self.pending[right] = self.nothing
        self._offer(left, next_ranks[to_apply])
        self._offer(prev_pos[to_apply], prev_ranks[to_apply])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, starting with the first, in each chain of overlapping pairs such as "aaaa"."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        chain_starts = np.maximum.accumulate(indices * np.append(True, ~overlaps))
        return positions[(indices - chain_starts) % 2 == 0]


def encode(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of the full text for every row, including duplicates.

    ``round_trip`` adds the ids as little-endian 32-bit integers (``packed_ids``) and the decoded
    bytes (``decoded``), avoiding the second Python worker that a separate ``decode`` call would need.

    Null or empty text yields no ids. Special tokens are encoded as ordinary text. Encoding a pre-token
    is O(n log n) in its length, so text without spaces is handled efficiently. Other columns are ignored.
    """
    ship_library(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def add_round_trip_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["token_ids"]
        return batch.append_column("packed_ids", pack_int32_lists(ids)).append_column(
            "decoded", broadcast_vocab.value.decode(ids)
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
        ):
            encoded = pa.table(
                {
                    "doc_id": chunk["doc_id"],
                    "token_ids": broadcast_vocab.value.encode(chunk["text"]),
                }
            )
            for output_batch in encoded.to_batches(_ROWS_PER_BATCH):
                yield (
                    add_round_trip_columns(output_batch) if round_trip else output_batch
                )

    schema = "doc_id long, token_ids array<int>" + (
        ", packed_ids binary, decoded binary" if round_trip else ""
    )
    return documents.select(col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        encode_batches, schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    The result is binary because a list may end partway through a character. A null list decodes to empty bytes.
    """
    ship_library(encoded.sparkSession)
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_token_ids(token_ids: pa.Array) -> pa.Array:
        batch_starts = range(0, len(token_ids), _ROWS_PER_BATCH)
        return pa.concat_arrays(
            [
                broadcast_vocab.value.decode(token_ids.slice(start, _ROWS_PER_BATCH))
                for start in batch_starts
            ]
        )

    return encoded.withColumn(
        "decoded", arrow_udf(decode_token_ids, "binary")("token_ids")
    )


def encode_with_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and add ``n_tokens`` and two SHA-256 digests for auditing.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers, and ``decoded_sha256`` hashes the decoded bytes.
    """
    return encode(documents, vocabulary, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
