"""Tests for the corpus pipeline. The documents and the credential are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from roomair.llm.bpe import Vocabulary
from roomair.llm.corpus import resolve_tokenizer_path
from roomair.llm.queries import RANKS_FILE
from roomair.llm.secret_scan import MASK
from tests.llm.samples import random_text, table, with_edge_case_rows

QUESTION = random_text(1, 20)
SECRET_TEXT_TEMPLATE = random_text(2, 80) + ' token = "{}"'


def make_documents(spark, rows):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": lit(None).cast("string"),
    }
    return table(spark, rows).withColumns(
        metadata_columns | {"n_chars": length("text").cast("long")}
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    table(spark, [(1, QUESTION)], ("item_id", "text")).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, data_dir):
    texts = [
        random_text(3, 80),
        random_text(3, 80).upper(),
        "spam and eggs " * 50,
        f"{random_text(4, 40)} {QUESTION} {random_text(5, 40)}",
        SECRET_TEXT_TEMPLATE.format(hashlib.sha1(b"made up").hexdigest()),
        random_text(6, 50_000),
    ]
    rows = with_edge_case_rows(texts)
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir).toArrow()

    decoded = Vocabulary.from_file(resolve_tokenizer_path(RANKS_FILE)).decode(
        result["token_ids"].combine_chunks()
    )
    actual = list(
        zip(
            result["doc_id"].to_pylist(),
            decoded.cast(pa.string()).to_pylist(),
            strict=True,
        )
    )
    expected = {rows[0], (4, SECRET_TEXT_TEMPLATE.format(MASK)), rows[5], *rows[-6:-1]}
    assert (len(actual), set(actual)) == (len(expected), expected)


@pytest.mark.parametrize(
    ("name", "lost"),
    [*zip(dict(corpus_pipeline.STAGES), [10, 5, 0, 0, 0], strict=True)],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, lost):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = with_edge_case_rows([])
    documents = make_documents(spark, rows)
    result = stage(spark, documents, data_dir)
    assert len(result.collect()) == len(rows) - lost
    assert stage is corpus_pipeline.tokenise or result.dtypes == documents.dtypes
    assert stage(spark, make_documents(spark, []), data_dir).collect() == []
