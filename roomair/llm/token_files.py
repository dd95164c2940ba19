"""Store a tokenised corpus as binary files that a trainer can memory-map.

A folder contains ``part-PARTITION-NUMBER.tokens`` files, whose names sort in ``doc_id`` order, and a Parquet
``manifest`` that lists them. The manifest is written last, so a folder without one is incomplete.
Each file has the following little-endian layout:

* a 48-byte header;
* the concatenated token ids of its documents, as unsigned 16-bit or 32-bit integers;
* the document start offsets and the final end offset, Elias-Fano encoded;
* each ``doc_id`` relative to the first, also Elias-Fano encoded.

Executors read and write the files directly, so the folder must be on a file system that PyArrow can access.
"""

import json
import os
import re
import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64
from tokenizers import Tokenizer

from roomair.llm.arrays import (
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    pack_int32_lists,
)
from roomair.llm.elias_fano import EliasFano
from roomair.llm.pre_tokens import CachedWordEncoder
from roomair.llm.workers import iter_chunk_slices, ship_library, sanitized_text
from roomair.session import frozen
from roomair.sources.folders import Location

_MAGIC = b"TOKENS01"
# Magic bytes, bytes per token id, token count, first doc_id, and the byte sizes of both Elias-Fano sequences.
_HEADER = struct.Struct("<8sQQqQQ")
_FILES_SCHEMA = "partition int, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
_BYTES_PER_CALL = 1 << 15
_DOCUMENTS_PER_READ = 1024


class TextEncoder:
    """Encode whole texts with a ``tokenizers`` tokenizer, treating special tokens as ordinary text.

    Plain byte-level BPE never merges across word boundaries, so in that case only uncached words are
    tokenised. Results are kept in a bounded cache for the lifetime of the worker.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """The length of each token, which equals its decoded byte count in a byte-level vocabulary."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    @cached_property
    def _works_by_word(self) -> bool:
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
            and not any(
                model.get(name)
                for name in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and all(token["special"] for token in config["added_tokens"])
            and np.count_nonzero(self._token_sizes == 1) >= 256
        )

    @cached_property
    def _memory(self) -> CachedWordEncoder:
        return CachedWordEncoder(self._encode_parts, self._token_sizes)

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return len(self._token_sizes) - 1

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        if self._works_by_word:
            return self._memory.encode(texts)
        encoded_chunks = (
            self._ask(texts[chunk].to_pylist()) for chunk in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(chunk_ids, pa.list_(pa.int32())) for chunk_ids in encoded_chunks]
        )

    def _encode_parts(self, parts: pa.Array) -> np.ndarray:
        batches = (
            [parts[chunk].to_pylist()]
            for chunk in iter_chunk_slices(parts, _BYTES_PER_CALL)
        )
        return np.concatenate(
            [
                np.array(self._ask(batch, is_pretokenized=True)[0], np.int32)
                for batch in batches
            ]
        )

    def _ask(self, inputs: list, is_pretokenized: bool = False) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


class TokenFile:
    """An open token file. Only the offsets and doc ids are held in memory; token ids are read on demand."""

    def __init__(self, stream: pa.NativeFile):
        header = _HEADER.unpack(stream.read_at(_HEADER.size, 0))
        (
            magic,
            self._id_bytes,
            n_tokens,
            self._first_doc_id,
            offsets_size,
            doc_ids_size,
        ) = header
        index_start = _HEADER.size + self._id_bytes * n_tokens
        if (
            magic != _MAGIC
            or stream.size() != index_start + offsets_size + doc_ids_size
        ):
            raise ValueError("This is not a complete token file")
        self._stream = stream
        self._offsets = EliasFano.from_bytes(stream.read_at(offsets_size, index_start))
        self._doc_ids = EliasFano.from_bytes(
            stream.read_at(doc_ids_size, index_start + offsets_size)
        )
        self._without_id = len(self) - self._doc_ids.count

    @staticmethod
    def write(
        stream: pa.NativeFile, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Write documents to ``stream``. They must already be sorted by ``doc_id``, nulls first."""
        non_null_ids = doc_ids.drop_null().to_numpy()
        first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        sequences = [
            EliasFano.encode(values.view(np.uint64)).to_bytes()
            for values in (offsets, non_null_ids - first_id)
        ]
        for section in (
            _HEADER.pack(
                _MAGIC, ids.itemsize, len(ids), first_id, *map(len, sequences)
            ),
            ids,
            *sequences,
        ):
            stream.write(section)

    def __len__(self) -> int:
        return self._offsets.count - 1

    def doc_ids(self, rows: Iterable[int]) -> pa.Array:
        """Return the ``doc_id`` of each given row."""
        indexes = np.array(rows) - self._without_id
        non_null_ids = (
            self._doc_ids.select(indexes[indexes >= 0]).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(indexes) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )

    def rows_between(self, first_doc_id: int, last_doc_id: int) -> range:
        """Return the rows whose ``doc_id`` is in the given inclusive range."""
        rows = range(self._without_id, len(self))
        start, stop = (
            bisect(rows, doc_id, key=lambda row: self.doc_ids([row])[0].as_py())
            for bisect, doc_id in (
                (bisect_left, first_doc_id),
                (bisect_right, last_doc_id),
            )
        )
        return rows[start:stop]

    def read(self, rows: range) -> tuple[np.ndarray, pa.Array]:
        """Read consecutive rows, returning each row's token offset within the file and its token ids."""
        offsets = self._offsets.select(np.arange(rows.start, rows.stop + 1)).view(
            np.int64
        )
        start, stop = (int(offset) * self._id_bytes for offset in offsets[[0, -1]])
        ids = np.frombuffer(
            self._stream.read_at(stop - start, _HEADER.size + start),
            f"<u{self._id_bytes}",
        )
        return offsets[:-1], to_list_array(ids.astype(np.int32), offsets - offsets[0])


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    text_bytes_per_file: int = 8 << 20,
) -> DataFrame:
    """Tokenise whole texts, append ``eos_id`` to each, and write them to a new folder in ``doc_id`` order.

    Returns the manifest, where ``start`` is the total token count of all preceding files. Null or empty
    text yields only the EOS token. Every row is written: null doc ids sort first, and ties are broken by
    text hash. Other columns are ignored, and empty input produces an empty manifest. Each task buffers one
    file at a time, and retries are idempotent: they write the same bytes to the same file names.
    """
    spark = documents.sparkSession
    target = Location(documents.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.make_folder()
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, root), partition_id = (
            _open_folder(uri),
            TaskContext.get().partitionId(),
        )
        for file_index, rows in enumerate(
            _split_into_files(batches, text_bytes_per_file)
        ):
            doc_ids = rows["doc_id"]
            name = f"part-{partition_id:08d}-{file_index:06d}.tokens"
            ids, offsets = flatten_lists(encoder.value.encode(rows["text"]))
            id_dtype = (
                "<u2" if max(encoder.value.largest_id, eos_id) < 1 << 16 else "<u4"
            )
            ids = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                TokenFile.write(stream, doc_ids, ids, offsets)
            file_system.move(temp_path, f"{root}/{name}")
            entry = [
                pa.array([partition_id], pa.int32()),
                [name],
                doc_ids[:1],
                doc_ids[-1:],
                [len(rows)],
                [len(ids)],
            ]
            yield pa.record_batch(
                entry, names=[column.split()[0] for column in _FILES_SCHEMA.split(",")]
            )

    # The text hash spreads a skewed doc_id, such as null, across partitions.
    sort_keys = [col("doc_id"), xxhash64("text")]
    texts_df = documents.select(col("doc_id").cast("long"), sanitized_text())
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with frozen(sorted_df.mapInArrow(write_partition, _FILES_SCHEMA)) as files_df:
        _with_start_offsets(files_df).write.parquet(f"{target.path}/manifest")
    return spark.read.parquet(f"{target.path}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_id_range: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and ``token_ids``.

    If an inclusive ``doc_id_range`` is given, only the files and byte ranges of those documents are read.
    Token ids are returned as an array or, if ``packed``, one binary value of little-endian uint32s.
    """
    ship_library(spark)
    source = Location(spark, folder)
    manifest_df = spark.read.parquet(f"{source.path}/manifest")
    uri = source.uri()
    if doc_id_range:
        within_upper_bound = isnull("first_doc_id") | (
            col("first_doc_id") <= doc_id_range[1]
        )
        manifest_df = manifest_df.filter(
            within_upper_bound & (col("last_doc_id") >= doc_id_range[0])
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open_folder(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{entry['file']}") as stream:
                token_file = TokenFile(stream)
                selected_rows = (
                    token_file.rows_between(*doc_id_range)
                    if doc_id_range
                    else range(len(token_file))
                )
                for start_row, stop_row in pairwise(
                    [*selected_rows[::_DOCUMENTS_PER_READ], selected_rows.stop]
                ):
                    starts, token_ids = token_file.read(range(start_row, stop_row))
                    token_ids = pack_int32_lists(token_ids) if packed else token_ids
                    columns = [
                        token_file.doc_ids(range(start_row, stop_row)),
                        entry["start"] + starts,
                        token_ids,
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "token_ids"]
                    )

    # Each small manifest row expands to a whole file, so Spark must not size these partitions by bytes.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return (
        manifest_df.select("file", "start")
        .repartition(n_partitions, "file")
        .mapInArrow(read_files, schema)
    )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _split_into_files(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per output file. File boundaries depend only on the rows, not on the input batching."""
    buffered, total_bytes = [], 0
    for batch in batches:
        end_offsets = total_bytes + np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )
        start = 0
        for stop in (
            np.flatnonzero(
                np.diff(
                    end_offsets // target_bytes, prepend=total_bytes // target_bytes
                )
            )
            + 1
        ):
            yield pa.concat_batches([*buffered, batch[start:stop]])
            buffered, start = [], stop
        if start < len(batch):
            buffered.append(batch[start:])
        total_bytes = end_offsets.max(initial=total_bytes)
    if buffered:
        yield pa.concat_batches(buffered)


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's global token offset as ``start``. The unpartitioned window sees only one row per partition."""
    totals_df = files.groupBy("partition").agg(F.sum("n_tokens").alias("total"))
    base_offset = F.sum("total").over(Window.orderBy("partition")) - col("total")
    offsets_df = totals_df.select("partition", base_offset.alias("base"))
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("partition").orderBy("file")
    ) - col("n_tokens")
    return (
        files.join(offsets_df, "partition")
        .withColumn("start", col("base") + local_offset)
        .drop("partition", "base")
    )
