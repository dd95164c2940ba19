"""Corpus pipeline: quality filtering, near-deduplication, decontamination, secret masking and tokenisation.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve
their input columns. The first stage drops null and empty texts, and the second drops duplicate rows.
Empty input produces empty output at every stage.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from roomair.llm import bpe
from roomair.llm.corpus import read_table, resolve_tokenizer_path
from roomair.llm.decontamination import drop_contaminated
from roomair.llm.quality import drop_low_quality
from roomair.llm.queries import RANKS_FILE
from roomair.llm.secret_scan import mask_secrets, train_secret_forest
from roomair.llm.simhash import drop_near_duplicates
from roomair.llm.starter_findings import starter_findings
from roomair.session import build_session, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents. Null text counts as short; duplicates are kept or dropped together."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to one row with the lowest id. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text contains a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. No rows are dropped, and null text stays null."""
    return mask_secrets(docs, train_secret_forest(starter_findings(spark)))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and the decoded bytes. Null text yields no ids."""
    return bpe.encode_with_digests(
        docs, bpe.Vocabulary.from_file(resolve_tokenizer_path(RANKS_FILE))
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
