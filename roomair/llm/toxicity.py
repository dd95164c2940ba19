"""Toxicity scoring trained on confirmed toxic documents and unlabelled text, without negative examples.

Moderation records identify toxic documents but not harmless ones, so the model uses non-negative
positive-unlabelled (PU) learning to distinguish confirmed documents from the overall corpus.
Its terms are words and word prefixes, which need no lexicon and work in any language.

Training uses bounded samples. Scoring processes the full text of each row and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count_if,
    desc,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from roomair.llm.arrays import run_start_mask
from roomair.llm.corpus import document_key
from roomair.llm.positive_unlabelled import SparseRows, fit_weights, sigmoid
from roomair.llm.words import Words
from roomair.llm.workers import (
    iter_chunk_slices,
    ship_library,
    make_text_udf,
    sanitized_text,
)
from roomair.session import frozen

_PREFIX_LENGTHS = (4, 5, 7)
# A feature is the square root of a term's count per this many words. Padding stops one word dominating a short text.
_TYPICAL_WORDS, _PADDING_WORDS = 300, 100
_COUNTING_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sample and vocabulary size limits, and the regularisation strength for weights with little evidence."""

    max_positives: int = 5_000
    max_unlabelled: int = 20_000
    max_terms: int = 1024
    ridge: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over term hashes. ``weights`` holds one weight per term, followed by the intercept."""

    terms: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the estimated probability that each text is toxic."""
        return pa.array(
            sigmoid(_build_features(texts, self.terms).margins(self.weights))
        )


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model with all ``documents`` as unlabelled data and those with a ``doc_id`` in ``confirmed`` as positives.

    ``prior`` is the estimated fraction of toxic documents. Sampling is hash-based, so training is deterministic.
    Duplicate rows count once, and null or unknown ids in ``confirmed`` are ignored. If there are no positives,
    or the prior is 0 or 1, the result is an intercept-only model that predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1")
    ship_library(documents.sparkSession)
    examples_df = documents.select(
        "doc_id", xxhash64(document_key()).alias("example"), "text"
    )
    with (
        frozen(examples_df.drop("text")) as example_keys_df,
        frozen(
            _training_sample(examples_df, example_keys_df, confirmed, config)
        ) as sample_df,
    ):
        n_positives, n_unlabelled = sample_df.agg(
            count_if("positive"), count_if("unlabelled")
        ).first()
        if not n_positives or prior in (0, 1):
            class_priors = np.clip([prior, 1 - prior], 1e-12, None)
            return ToxicityModel(
                np.empty(0, np.int64), np.log(class_priors[:1] / class_priors[1])
            )
        term_stats = (
            _select_discriminative_terms(sample_df, n_positives, n_unlabelled)
            .limit(config.max_terms)
            .toArrow()
        )
        terms = term_stats["term"].to_numpy()
        schema = "example long, positive boolean, unlabelled boolean, column int, value float"
        entries = sample_df.mapInArrow(
            partial(_feature_entries, terms=terms), schema
        ).toArrow()

    # Penalise a term less when it has stronger evidence and higher estimated precision, P(toxic | term).
    precision = np.minimum(prior * term_stats["lift"].to_numpy(), 1)
    penalties = (
        config.ridge
        * prior
        / (n_positives * term_stats["evidence"].to_numpy() * precision**2)
    )
    positives = _to_sparse_matrix(
        entries.filter(entries["positive"]), (n_positives, len(terms))
    )
    unlabelled = _to_sparse_matrix(
        entries.filter(entries["unlabelled"]), (n_unlabelled, len(terms))
    )
    return ToxicityModel(terms, fit_weights(positives, unlabelled, prior, penalties))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, computed solely from its full text.

    Null or empty text scores the same as text with no known terms. Duplicate rows are preserved, and
    other columns are ignored. Memory usage scales with the longest text.
    """
    score_udf = make_text_udf(documents.sparkSession, model.scores, "double")
    return documents.select("doc_id", score_udf(sanitized_text()).alias("score"))


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct values with the smallest hashes. The limit makes broadcasting safe."""
    distinct_df = df.dropna().distinct()
    hash_fraction = pmod(xxhash64(*df.columns), lit(1 << 53)) / (1 << 53)
    # Prefilter to keep the final sort close to the sample size, regardless of the partition count.
    candidates_df = distinct_df.filter(
        hash_fraction < (2 * sample_size + 100) / max(distinct_df.count(), 1)
    )
    return broadcast(candidates_df.orderBy(hash_fraction).limit(sample_size))


def _training_sample(
    examples: DataFrame,
    example_keys: DataFrame,
    confirmed: DataFrame,
    config: TrainingConfig,
) -> DataFrame:
    """Return sampled texts with their ``example`` hash, flagged as ``positive``, ``unlabelled`` or both."""
    toxic_df = example_keys.join(confirmed.select("doc_id"), "doc_id", "left_semi")
    positives_df = _sample_by_hash(
        toxic_df.select("example"), config.max_positives
    ).withColumn("positive", lit(True))
    unlabelled_df = _sample_by_hash(
        example_keys.select("example"), config.max_unlabelled
    ).withColumn("unlabelled", lit(True))
    return (
        examples.join(positives_df, "example", "left")
        .join(unlabelled_df, "example", "left")
        .filter("positive OR unlabelled")
        .select("example", sanitized_text(), "positive", "unlabelled")
        .fillna(False)
        .distinct()
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each term occurrence, and the word count of each text."""
    words = Words(texts)
    rows, hashes = [words.text], [words.hashes]
    for length in _PREFIX_LENGTHS:
        eligible_words = np.flatnonzero(words.stops - words.starts >= length)
        starts = words.starts[eligible_words]
        rows.append(words.text[eligible_words])
        hashes.append(~words.hash_span(starts, starts + length))
    return (
        np.concatenate(rows),
        np.concatenate(hashes).view(np.int64),
        np.diff(words.offsets),
    )


def _build_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    rows, hashes, n_words = _extract_terms(texts)
    columns = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    packed_indexes, counts = np.unique(
        rows[columns >= 0] << 32 | columns[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(packed_indexes, 1 << 32)
    values = np.sqrt(counts * _TYPICAL_WORDS / (n_words[rows] + _PADDING_WORDS))
    return SparseRows((len(texts), len(terms)), rows, columns, values)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's positive and unlabelled document frequencies for each chunk of the sample."""
    for sample in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], _COUNTING_CHUNK_BYTES)
    ):
        rows, hashes, _ = _extract_terms(sample["text"])
        terms, columns = np.unique(hashes, return_inverse=True)
        packed_indexes = np.sort(rows << 32 | columns)
        rows, columns = np.divmod(
            packed_indexes[run_start_mask(packed_indexes)], 1 << 32
        )
        counts = {
            label: np.bincount(
                columns[np.asarray(sample[label])[rows]], minlength=len(terms)
            )
            for label in ("positive", "unlabelled")
        }
        yield pa.record_batch({"term": terms, **counts})


def _select_discriminative_terms(
    sample: DataFrame, n_positives: int, n_unlabelled: int
) -> DataFrame:
    """Return the terms overrepresented among positives with their ``lift``, sorted by descending ``evidence``.

    ``evidence`` is the log-likelihood ratio against the null hypothesis of equal frequency in both samples.
    """
    counts_df = sample.mapInArrow(
        _count_terms, "term long, positive long, unlabelled long"
    )
    positive = F.sum("positive")
    unlabelled = F.sum("unlabelled")
    pooled_rate = (positive + unlabelled) / (n_positives + n_unlabelled)

    def log_likelihood_ratio(count: Column, sample_size: int) -> Column:
        return when(
            count > 0, count * log(count / sample_size / pooled_rate)
        ).otherwise(0)

    term_stats_df = counts_df.groupBy("term").agg(
        positive.alias("positives"),
        (
            positive / n_positives / (greatest(unlabelled, lit(0.5)) / n_unlabelled)
        ).alias("lift"),
        (
            log_likelihood_ratio(positive, n_positives)
            + log_likelihood_ratio(unlabelled, n_unlabelled)
        ).alias("evidence"),
    )
    return term_stats_df.filter("positives > 1 AND lift > 1 AND evidence > 0").orderBy(
        desc("evidence"), "term"
    )


def _feature_entries(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for sample in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        features = _build_features(sample["text"], terms)
        entries = sample.drop_columns("text").take(features.rows)
        columns = pa.array(features.columns.astype(np.int32))
        values = pa.array(features.values.astype(np.float32))
        yield entries.append_column("column", columns).append_column("value", values)


def _to_sparse_matrix(entries: pa.Table, shape: tuple[int, int]) -> SparseRows:
    """Build a sparse matrix in deterministic order. Examples with no entries become the trailing rows."""
    entries = entries.sort_by([("example", "ascending"), ("column", "ascending")])
    rows = np.cumsum(run_start_mask(entries["example"].to_numpy())) - 1
    return SparseRows(
        shape, rows, entries["column"].to_numpy(), entries["value"].to_numpy()
    )
