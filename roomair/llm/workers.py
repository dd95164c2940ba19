"""Utilities for running vectorized code on executors in bounded-size chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import roomair
from roomair.llm.arrays import run_starts
from roomair.session import new_scratch_path
from roomair.sources.folders import Location

_ARCHIVE = "roomair.zip"
# Small enough that the intermediate arrays for one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_RETAINED_BYTES = 60 << 20


def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless it is already shipped or running from an archive."""
    package_dir = Path(roomair.__file__).parent
    if not package_dir.is_dir() or any(
        path.endswith(f"/{_ARCHIVE}") for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    target = Location(spark, new_scratch_path(spark, "library")) / _ARCHIVE
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri())


@cache
def retain_freed_memory() -> None:
    """Make this worker reuse freed array memory to avoid page faults on every chunk.

    glibc malloc returns free memory to the OS once it reaches twice the size of the largest block freed
    so far. Allocating and freeing one untouched block raises that trim threshold at no cost.
    """
    np.empty(_RETAINED_BYTES // 2, np.uint8)


def sanitized_text(name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of ``texts``. A chunk exceeds ``chunk_bytes`` by at most its last string."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    starts = run_starts((np.cumsum(sizes) - sizes) // chunk_bytes).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to one chunk of strings at a time. Inputs must not be null."""
    ship_library(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)
