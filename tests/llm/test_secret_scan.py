"""Tests for secret detection and masking. All credentials are fake."""

import hashlib
import re

import pytest
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    md5,
    pmod,
    regexp_replace,
    xxhash64,
)

from roomair.llm.corpus import read_table
from roomair.llm.forest import fit_forest
from roomair.llm.secret_scan import (
    MASK,
    mask_secrets,
    scan_secrets,
    train_secret_forest,
)
from roomair.llm.starter_findings import starter_findings
from tests.llm.samples import random_text, table, sorted_rows, with_edge_case_rows

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
RANDOM_TOKEN = "q7Rk2VxZ9mTb4LwN8cYd1HsF6gJp3AeU5oKi"
SECRETS = [
    ('😀 token = "{}" and on', HEX_TOKEN),
    ("SERVICE_SECRET={}\n", RANDOM_TOKEN),
    ('{{"refreshToken": "{}"}}', RANDOM_TOKEN[:24]),
    ("Authorization: Bearer {}", f"eyJ{RANDOM_TOKEN}.eyJ{RANDOM_TOKEN}.{RANDOM_TOKEN}"),
    ("I pasted {} by mistake", f"ghp_{RANDOM_TOKEN}"),
    ("access_key_id = {}", f"AKIA{RANDOM_TOKEN[:16].upper()}"),
    ("password: {}", "tR7#kq2Zp!"),
    ("mysql://root:{}@host.example/db", "x9Kq2mZt7w"),
    ('url = "postgresql+ssl://app:{}@host.example/db"', "x9Kq2mZt7w"),
    ("passwd='{}'", f"{RANDOM_TOKEN[:18]}!x7"),
    (
        "key:\n{}\nthanks",
        f"-----BEGIN RSA PRIVATE KEY-----\n{RANDOM_TOKEN}\n{RANDOM_TOKEN}\nab==\n-----END RSA PRIVATE KEY-----",
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN} yesterday",
    f'checksum = "{HEX_TOKEN}"',
    "request id 123e4567-e89b-12d3-a456-426614174000",
    'api_key = "insert_your_key_here"',
    "token = getSessionTokenFromRequest",
    "password=xxxxxxxxxxxx",
    "parcel 4929173650281947 is late",
    "see AbstractSingletonProxyFactoryBean",
    "in src/main/resources/application",
    f'token = "{MASK}"',
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(starter_findings(spark))


def test_forest_learns_feature_interaction_regardless_of_partitioning(spark):
    features = array(
        *(pmod(xxhash64("id", lit(n)), lit(10)).cast("int") for n in range(6))
    )
    df = spark.range(3000).withColumn("features", features)
    df = df.withColumn("label", expr("(features[0] > 6) != (features[3] > 2)"))
    model = fit_forest(df.where("id < 2000"), 6, n_trees=8, depth=4)
    is_correct = (model.probability(col("features")) >= 0.5) == col("label")
    assert df.where("id >= 2000").where(is_correct).count() > 980
    assert (
        fit_forest(df.where("id < 2000").repartition(3), 6, n_trees=8, depth=4) == model
    )
    empty_model = fit_forest(df.limit(0), 6, n_trees=2, depth=1)
    assert df.select(empty_model.probability(col("features"))).first()[0] == 0


def test_locates_and_masks_secrets_without_false_positives(spark, forest):
    texts = [template.format(secret) for template, secret in SECRETS] + NON_SECRETS
    result = scan_secrets(
        table(spark, list(enumerate(texts))), forest, path=None
    ).collect()
    assert {row.n_candidates for row in result} == {1}
    expected = [
        ([(template.format("\0").index("\0"), len(secret))], template.format(MASK))
        for template, secret in SECRETS
    ]
    assert [
        ([secret[:2] for secret in row.secrets], row.text) for row in sorted(result)
    ] == expected + [([], text) for text in NON_SECRETS]


def test_masks_secret_when_key_name_is_long_enough_to_be_a_candidate(spark, forest):
    templates = ["export STORAGE_SECRET_ACCESS_KEY={}", 'payment_gateway_token = "{}"']
    rows = [
        (doc_id, template.format(RANDOM_TOKEN))
        for doc_id, template in enumerate(templates)
    ]
    masked = scan_secrets(table(spark, rows), forest, path=None).orderBy("doc_id")
    assert [row.text for row in masked.collect()] == [
        template.format(MASK) for template in templates
    ]


def test_fully_scans_long_text_with_thousands_of_candidates(spark, forest):
    text = (
        f"{random_text(1, 50_000)} {'a' * 100_000} "
        + f'commit {HEX_TOKEN} was pushed by somebody\ntoken = "{HEX_TOKEN}"\n' * 1500
    )
    (row,) = scan_secrets(table(spark, [(1, text)]), forest, path=None).collect()
    assert [secret.start for secret in row.secrets] == [
        match.end() for match in re.finditer('token = "', text)
    ]
    assert row.text == text.replace(f'"{HEX_TOKEN}"', f'"{MASK}"')


def test_masking_preserves_edge_case_rows_and_schema(spark, forest):
    rows = [(*row, None) for row in with_edge_case_rows([f'token = "{HEX_TOKEN}"'])]
    documents = table(spark, rows, ("doc_id", "text", "source")).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    masked = mask_secrets(documents, forest)
    assert masked.dtypes == documents.dtypes
    expected = [(0, f'token = "{MASK}"', None, 18), *((*row, -1) for row in rows[1:])]
    assert sorted_rows(
        masked.select("doc_id", "text", "source", "n_chars")
    ) == sorted_rows(expected)
    assert mask_secrets(documents.limit(0), forest).collect() == []


def test_masks_only_tokens_in_sample_documents_without_python_udfs_or_shuffle(
    spark, test_data, forest
):
    documents = read_table(spark, test_data / "sf0.1", "documents")
    result = scan_secrets(documents, forest)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange|RDD",
        result._jdf.queryExecution().executedPlan().toString(),
    )
    expected = documents.select(
        "doc_id", md5(regexp_replace("text", '(?i)(?<=token = ")[0-9a-f]{40}', MASK))
    )
    assert sorted_rows(result.select("doc_id", md5("text"))) == sorted_rows(expected)
