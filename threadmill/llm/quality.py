"""Text quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

The corpus is a mixture of high-quality (positive) and low-quality (negative) documents, and some of the positives
are labelled as trusted. Training has three steps:

1. Fit a logistic regression that ranks documents by their similarity to the trusted ones.
2. Estimate the class prior (the fraction of positives in the corpus) from that ranking over all documents, using
   best-bin estimation (Garg et al. 2021).
3. Initialise a linear classifier from the ranking model and minimise the non-negative risk of Kiryo et al. (2017).

Gradient steps run on a bounded sample, but the unlabelled risk term still reflects the full corpus: between rounds
of optimisation, Spark evaluates it on all documents and the sampling error is subtracted (Johnson and Zhang 2013).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.literals import nested_literal
from threadmill.functions.vectors import to_matrix
from threadmill.llm.fitting import bounded_sample, minimise_with_adam, sigmoid
from threadmill.llm.text_features import FEATURES, text_features
from threadmill.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000
MIN_TRUSTED = 30
MIN_QUALITY_SCORE = 0.3

# Clip standardised features to this magnitude so that a single outlier cannot dominate the score.
_MAX_DEVIATIONS = 6.0
_SCORE_BINS = 1_000
_WEIGHT_DECAY = 3e-4
_CORPUS_PASSES = 2
# Round corpus-wide aggregates so that the model does not depend on task completion order.
_DECIMALS = 9


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised ``FEATURES``, with the class ``prior`` used to fit it."""

    centres: tuple[float, ...] = (0.0,) * len(FEATURES)
    scales: tuple[float, ...] = (1.0,) * len(FEATURES)
    weights: tuple[float, ...] = (0.0,) * (len(FEATURES) + 1)
    prior: float = 1.0

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where higher means the text is more likely to be high quality."""
        return self.score_features(text_features(text))

    def score_features(self, features: Column) -> Column:
        """Compute ``score`` from precomputed text features."""
        return _score(self.inputs(features), self.weights)

    def inputs(self, features: Column) -> Column:
        """Standardise and clip the features, then append a constant 1 for the bias term."""
        centres, scales = (
            nested_literal(values, "array<double>")
            for values in (self.centres, self.scales)
        )

        def standardise(value: Column, index: Column) -> Column:
            z_score = (value - centres[index]) / scales[index]
            return F.greatest(
                F.least(z_score, F.lit(_MAX_DEVIATIONS)), F.lit(-_MAX_DEVIATIONS)
            )

        return F.concat(F.transform(features, standardise), F.array(F.lit(1.0)))


def fit_quality_model(
    docs: DataFrame, trusted_df: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model with ``docs`` as unlabelled data and those whose ``doc_id`` is in ``trusted_df`` as positives.

    Reads ``doc_id`` and ``text``; features come only from the text. Samples at most ``max_training_rows`` rows each
    from the trusted and unlabelled data. Feature scaling, the class prior and the unlabelled risk use all rows.

    Null text is treated as empty, null ids are never trusted, and trusted ids are deduplicated. With fewer than
    ``MIN_TRUSTED`` distinct trusted texts there is too little data to train on, and the model scores every text 0.5.
    """
    return _fit(_materialize_features(docs), trusted_df, max_training_rows)


def score_quality(
    docs: DataFrame,
    trusted_df: DataFrame,
    min_score: float = MIN_QUALITY_SCORE,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a model as in ``fit_quality_model`` and score the same documents, reading their text only once.

    Returns ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``min_score``) for every row,
    including rows with a null or duplicate text or id. Empty input returns no rows.
    """
    features_df = _materialize_features(docs)
    score = _fit(features_df, trusted_df, max_training_rows).score_features(
        F.col("features")
    )
    scored_df = features_df.select("doc_id", score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def _materialize_features(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", text_features("text").alias("features")), "text-features"
    )


def _fit(
    features_df: DataFrame, trusted_df: DataFrame, max_training_rows: int
) -> QualityModel:
    trusted_df = materialize(
        features_df.join(trusted_df.select("doc_id").distinct(), "doc_id", "left_semi"),
        "trusted",
    )
    if (
        trusted_df.select("features").distinct().limit(MIN_TRUSTED).count()
        < MIN_TRUSTED
    ):
        return QualityModel()
    columns = [F.col("features")[i] for i in range(len(FEATURES))]
    moments = [
        F.array(*map(F.avg, columns)),
        F.array(*[F.stddev_pop(column) + 0.01 for column in columns]),
    ]
    scaler = QualityModel(
        *map(tuple, np.round(features_df.agg(*moments).first(), _DECIMALS).tolist())
    )
    inputs = scaler.inputs(F.col("features")).alias("inputs")
    trusted_df = trusted_df.select("doc_id", inputs)
    corpus_df = features_df.select("doc_id", inputs)
    unlabelled = _collect_input_matrix(bounded_sample(corpus_df, max_training_rows))

    # In-sample scores are biased upwards, so cross-fit: score each fold with the model trained on the other.
    is_odd = F.xxhash64("inputs") % 2 != 0
    folds = [trusted_df.filter(is_odd), trusted_df.filter(~is_odd)]
    samples = [
        _collect_input_matrix(bounded_sample(fold, max_training_rows // 2))
        for fold in folds
    ]
    fold_weights = [_fit_ranking_weights(sample, unlabelled) for sample in samples]
    prior = fmean(
        estimate_prior(
            _score_histogram(fold, ranking_weights),
            _score_histogram(corpus_df, ranking_weights),
        )
        for fold, ranking_weights in zip(folds, reversed(fold_weights))
    )

    positive = np.concatenate(samples)
    ranking_weights = np.mean(fold_weights, axis=0)
    # Initialise the bias so that the predicted positive rate on the corpus matches the class prior.
    ranking_weights[-1] -= np.quantile(unlabelled @ ranking_weights, 1 - prior)
    weights = _minimise_risk(
        positive, unlabelled, np.zeros(len(ranking_weights) + 1), prior, ranking_weights
    )
    for _ in range(_CORPUS_PASSES):
        sampling_error = _mean_score_and_gradient(
            unlabelled, weights
        ) - _corpus_score_and_gradient(corpus_df, weights)
        weights = _minimise_risk(
            positive, unlabelled, sampling_error, prior, weights, rate=0.005
        )
    return replace(scaler, weights=tuple(weights.tolist()), prior=prior)


def estimate_prior(
    trusted_counts: np.ndarray, corpus_counts: np.ndarray, delta: float = 0.1
) -> float:
    """Estimate the fraction of positive documents from histograms with bins in ascending score order.

    Above a threshold that no negative reaches, the corpus tail fraction equals the prior times the trusted tail
    fraction. The threshold is chosen to minimise an upper confidence bound on their ratio.
    """
    trusted_tail, corpus_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (trusted_counts, corpus_counts)
    )
    margin = sum(
        math.sqrt(math.log(4 / delta) / (2 * counts.sum()))
        for counts in (trusted_counts, corpus_counts)
    )
    trusted_tail, corpus_tail = (
        trusted_tail[trusted_tail > 0],
        corpus_tail[trusted_tail > 0],
    )
    best_bin = np.argmin((corpus_tail + margin) / trusted_tail)
    return min(1.0, float(corpus_tail[best_bin] / trusted_tail[best_bin]))


def _fit_ranking_weights(positive: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    def gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_term = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        positive_term = sigmoid(-(positive @ weights)) @ positive / len(positive)
        return (
            unlabelled_term
            - positive_term
            + _weight_decay_gradient(weights, len(positive))
        )

    return minimise_with_adam(
        gradient, np.zeros(positive.shape[1]), steps=200, rate=0.05
    )


def _minimise_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    sampling_error: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
    rate: float = 0.1,
) -> np.ndarray:
    """Minimise ``prior * E_p[1 - score] + max(0, E_u[score] - prior * E_p[score])``.

    The difference in the second term is an unbiased estimate of the loss on the negative class. A value below zero
    indicates overfitting, in which case the step performs gradient ascent on that term instead.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = prior * _mean_score_and_gradient(positive, weights)
        negative_term = (
            _mean_score_and_gradient(unlabelled, weights)
            - sampling_error
            - positive_term
        )
        return _weight_decay_gradient(weights, len(positive)) + (
            negative_term[1:] - positive_term[1:]
            if negative_term[0] >= 0
            else -negative_term[1:]
        )

    return minimise_with_adam(gradient, initial_weights, steps=400, rate=rate)


def _mean_score_and_gradient(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return one array containing the mean score followed by its gradient with respect to ``weights``."""
    scores = sigmoid(inputs @ weights)
    return np.append(scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs))


def _corpus_score_and_gradient(df: DataFrame, weights: np.ndarray) -> np.ndarray:
    scored_df = df.withColumn("score", _score(F.col("inputs"), weights.tolist()))
    gradient_exprs = [
        f"avg(score * (1 - score) * inputs[{i}])" for i in range(len(weights))
    ]
    return np.round(
        scored_df.selectExpr("avg(score)", *gradient_exprs).first(), _DECIMALS
    )


def _score(inputs: Column, weights: Sequence[float]) -> Column:
    terms = F.zip_with(
        inputs,
        nested_literal(weights, "array<double>"),
        lambda value, weight: value * weight,
    )
    return 0.5 + 0.5 * F.tanh(
        0.5 * F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    )


def _weight_decay_gradient(weights: np.ndarray, num_examples: int) -> np.ndarray:
    """Return the L2 penalty gradient, excluding the bias. Small samples get a larger penalty to limit overfitting."""
    return (_WEIGHT_DECAY + 1 / num_examples) * np.append(weights[:-1], 0)


def _collect_input_matrix(sample_df: DataFrame) -> np.ndarray:
    return to_matrix(sample_df.select("inputs").toArrow()["inputs"])


def _score_histogram(df: DataFrame, weights: np.ndarray) -> np.ndarray:
    counts = np.zeros(_SCORE_BINS + 1)
    score = _score(F.col("inputs"), weights.tolist())
    for bin_idx, count in df.groupBy(F.floor(score * _SCORE_BINS)).count().collect():
        counts[bin_idx] = count
    return counts
