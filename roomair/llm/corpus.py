"""Helpers for reading corpus tables and building document join keys."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, translate, xxhash64


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a compact join ``key`` from the id and text hash, so results join back despite null or duplicate ids."""
    # Match the type read back from Parquet. A join that had to cast the key could not propagate its partitioning.
    return (
        struct("doc_id", xxhash64("text"))
        .cast("struct<doc_id: long, text_hash: long>")
        .alias("key")
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))
