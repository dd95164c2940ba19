"""Queries that run each operator on the full tables in a data directory, using production settings.

The tables are ``documents``, ``pages`` (``page_id``, ``url``, ``html``), ``benchmark`` (``item_id``, ``text``)
and ``labels`` (``doc_id``, ``toxic``). Large outputs are summarized by size and checksum.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from roomair.llm import bpe
from roomair.llm.corpus import read_table, resolve_tokenizer_path
from roomair.llm.decontamination import find_contamination
from roomair.llm.html_text import extract_main_text
from roomair.llm.quality import evaluate_quality
from roomair.llm.repeated_spans import remove_repeated_spans
from roomair.llm.secret_scan import scan_secrets, train_secret_forest
from roomair.llm.simhash import near_duplicate_groups
from roomair.llm.starter_findings import starter_findings
from roomair.llm.token_files import read_token_files, write_token_files
from roomair.llm.toxicity import fit_toxicity, score_toxicity
from roomair.llm.url_filter import evaluate_urls, build_rule_table
from roomair.session import new_scratch_path

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.7


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    verdicts = evaluate_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(
        resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    )
    return bpe.encode_with_digests(
        read_table(spark, data_dir, "documents"), vocabulary
    ).drop("token_ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and CRC-32 of its token IDs."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        tokenizer_path,
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, token_dir, packed=True).select(
        "doc_id",
        "start",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report per-document counts and the SHA-256 of the remaining bytes."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One third are ``held_out``: their texts and labels are excluded from training.

    Toxic labels in the training split identify the known positives, and their proportion is the class prior.
    """
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(
        documents.filter(~held_out), train_labels.filter("toxic = 1"), prior
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in each document, along with the masked text."""
    return scan_secrets(
        read_table(spark, data_dir, "documents"),
        train_secret_forest(starter_findings(spark)),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and repetition metrics, and whether it passes the quality filters."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))
