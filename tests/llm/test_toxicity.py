"""Tests for the toxicity classifier, using made-up words in place of real insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roomair.llm.positive_unlabelled import SparseRows, class_risks, fit_weights
from roomair.llm.queries import toxicity_scores
from roomair.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.samples import random_text, table, sorted_rows, with_edge_case_rows

INSULTS = ["zorchwit", "Zorchface", "vexxhound", "QUUXBRAIN"]


def make_toxic_text(seed):
    return f"{random_text(seed, 40)} {', '.join(random.Random(seed).choices(INSULTS, k=3))}! {random_text(seed + 5000, 40)}"


def test_estimates_negative_class_risk_from_unlabelled_data():
    rng = np.random.default_rng(0)
    positives = rng.normal(2, 1, 200)
    negatives = rng.normal(-1, 1, 800)
    _, estimate = class_risks(positives, np.concatenate([positives, negatives]), 0.2)
    assert estimate == pytest.approx(0.8 * np.logaddexp(0, negatives).mean())


def test_risk_stays_non_negative_when_model_can_overfit_positives():
    rows = np.arange(50)
    positives, unlabelled = (
        SparseRows((50, 100), rows, rows + offset, np.ones(50)) for offset in (0, 50)
    )
    weights = fit_weights(positives, unlabelled, 0.3, np.zeros(100))
    assert (
        class_risks(positives.margins(weights), unlabelled.margins(weights), 0.3)[1]
        > -0.01
    )


def test_detects_unlabelled_toxic_documents_with_capped_training_sample(spark):
    texts = [
        make_toxic_text(n) if n % 5 == 0 else random_text(n, 80) for n in range(600)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            f"{random_text(1, 30_000)} {' '.join(INSULTS * 150)}",
            random_text(2, 30_000),
        ]
    )
    documents_df = table(spark, rows)
    positives_df = table(
        spark, [(doc_id, None) for doc_id in [*range(0, 300, 5), 0, 0, None]]
    )
    config = TrainingConfig(max_positives=40, max_unlabelled=400)

    model = fit_toxicity(documents_df, positives_df, 0.2, config)
    scores = score_toxicity(documents_df, model).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    assert sorted_rows((row.doc_id, row.score >= 0.5) for row in scores) == sorted_rows(
        (doc_id, doc_id in range(0, 601, 5)) for doc_id, _ in rows
    )
    refitted_model = fit_toxicity(
        documents_df.repartition(7), positives_df, 0.2, config
    )
    assert refitted_model.weights.tolist() == model.weights.tolist()


def test_scores_equal_prior_when_training_data_is_empty(spark):
    empty_df = table(spark, [])
    model = fit_toxicity(empty_df, empty_df, 0.25)
    assert score_toxicity(empty_df, model).collect() == []
    scores = score_toxicity(
        table(spark, [(1, None), (2, make_toxic_text(2))]), model
    ).collect()
    assert [row.score for row in scores] == pytest.approx([0.25, 0.25])


def test_predicts_true_labels_when_held_out_labels_are_flipped(
    spark, test_data, tmp_path
):
    labels = (
        pq.read_table(test_data / "sf0.1" / "labels.parquet")
        .to_pandas()
        .set_index("doc_id")
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.index]
    )
    flipped_labels = labels.assign(
        toxic=np.where(held_out, 1 - labels.toxic, labels.toxic)
    ).reset_index()
    pq.write_table(pa.Table.from_pandas(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        test_data / "sf0.1" / "documents.parquet"
    )

    scored = labels.join(
        toxicity_scores(spark, tmp_path).toPandas().set_index("doc_id")
    )
    assert (scored.held_out == held_out).all()
    positive_rates = scored[held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9
    assert positive_rates[0] < 0.02
