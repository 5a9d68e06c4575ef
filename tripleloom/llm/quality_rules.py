"""Filter documents with fixed rules, followed by anomaly detection on their text statistics.

An isolation forest is trained on the statistics of documents labelled as good. The anomaly score
above which a document is rejected is chosen to minimize errors across all labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col

from tripleloom.llm.isolation_forest import IsolationForest
from tripleloom.llm.tables import deterministic_sample, store, exclude_documents
from tripleloom.llm.text_statistics import (
    RATIOS,
    feature_matrix,
    make_predict_udf,
    ratio,
    text_statistics,
    with_quality_labels,
)

# Number of score histogram bins between 0 and 1, used to calibrate the threshold.
_SCORE_STEPS = 1000
# Maximum fraction of good examples to reject when there are no bad examples to calibrate against.
_DEFAULT_REJECTION_RATE = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and the isolation forest.

    The forest trains on at most ``n_trees * rows_per_tree`` documents, with their ratios jittered
    by up to ``tolerance``. Without jitter, it would never split on a ratio that is 0 in all good
    documents, however large it is in others.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    n_trees: int = 100
    rows_per_tree: int = 256
    tolerance: float = 0.01


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `text_statistics`, plus ``base_failed``, ``anomaly`` and ``kept``.

    See `with_quality_labels` for ``labels``. Null or empty text fails the base rules. If no
    document labelled as good passes them, only the base rules apply.
    """
    n_words = col("n_words")
    features = array(*map(ratio, RATIOS))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    stats = store(text_statistics(docs), "statistics").withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )
    passing = stats.filter(~col("base_failed")).select(
        "doc_id", features.alias("features")
    )
    labelled = store(with_quality_labels(passing, labels), "labelled")
    sample = deterministic_sample(
        labelled.filter("is_good"), rules.n_trees * rules.rows_per_tree
    )
    train_features = feature_matrix(sample.toArrow()["features"], len(RATIOS))
    jitter = np.random.default_rng(0).uniform(
        -rules.tolerance, rules.tolerance, train_features.shape
    )
    forest = IsolationForest.fit(
        train_features + jitter, rules.n_trees, rules.rows_per_tree
    )
    anomaly_udf = make_predict_udf(forest.scores, len(RATIOS))
    threshold = _calibrate_threshold(
        labelled.withColumn("anomaly", anomaly_udf("features"))
    )
    return stats.withColumn("anomaly", anomaly_udf(features)).withColumn(
        "kept", ~col("base_failed") & (col("anomaly") <= threshold)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows rejected by `evaluate_quality`, along with any rows that share their id."""
    return exclude_documents(
        docs, evaluate_quality(docs, labels, rules).filter(~col("kept"))
    )


def _calibrate_threshold(labelled: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, taking the middle one on ties."""
    score_bin = ceil(col("anomaly") * _SCORE_STEPS)
    counts = np.zeros((2, _SCORE_STEPS + 1))
    for is_good, bin_idx, count in (
        labelled.groupBy("is_good", score_bin).count().collect()
    ):
        counts[int(is_good), bin_idx] = count
    accepted_bad, accepted_good = counts.cumsum(axis=1)
    rejected_good = accepted_good[-1] - accepted_good
    if not accepted_good[-1]:
        return 1.0
    if not accepted_bad[-1]:
        return (
            float(
                np.argmax(rejected_good <= _DEFAULT_REJECTION_RATE * accepted_good[-1])
            )
            / _SCORE_STEPS
        )
    errors = accepted_bad + rejected_good
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
