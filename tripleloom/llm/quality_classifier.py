"""Score document quality with an additive model over text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tripleloom.llm.additive_model import AdditiveModel
from tripleloom.llm.tables import deterministic_sample, store
from tripleloom.llm.text_statistics import (
    RATIOS,
    feature_matrix,
    make_predict_udf,
    ratio,
    text_statistics,
    with_quality_labels,
)

_SIZE_FEATURES = ("n_words", "n_lines")
# The order defines the feature indices used in a model's tables.
FEATURES = (*RATIOS, *_SIZE_FEATURES)
MAX_TRAINING_ROWS = 100_000


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``features`` of its full text, materialized for reuse."""
    features = array(*map(ratio, RATIOS), *_SIZE_FEATURES).alias("features")
    return store(text_statistics(docs).select("doc_id", features), "features")


def fit_quality_model(
    features: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train on at most ``max_rows`` labelled documents; see `with_quality_labels` for ``labels``."""
    labelled = store(with_quality_labels(features, labels), "labelled")
    sample = deterministic_sample(labelled, max_rows).toArrow()
    train_features = feature_matrix(sample["features"], len(FEATURES))
    return AdditiveModel.fit(train_features, np.asarray(sample["is_good"], np.float64))


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of a good label.

    Null or empty text is scored normally, with all features set to 0.
    """
    score_udf = make_predict_udf(model.probabilities, len(FEATURES))
    return features.select("doc_id", score_udf("features").alias("score"))
