"""A text quality classifier trained on trusted documents, with no negative examples.

A single scan extracts a small feature vector from each text. Positive-unlabelled (PU) learning
over the whole corpus then separates trusted texts from the rest. Scores depend only on the text.

Null texts are scored as empty strings, and long texts are not truncated. Duplicates count once
during training, so they cannot bias the model, and all receive the same score. Columns other
than ``doc_id`` and ``text`` are ignored. If there are no trusted documents, every score is 0.5.
Empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.batches import map_batches, slice_text_batches, to_list_array
from botsieve.llm.corpus import KEY_TYPE, select_key_and_text, materialize
from botsieve.llm.pu_learning import fit_positive_unlabelled
from botsieve.llm.quality_signals import SIGNALS, compute_signals
from botsieve.storage.folders import read_json, write_json

MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A logistic model with one weight per signal and the estimated positive class prior."""

    intercept: float
    weights: dict[str, float]
    prior: float

    def score(self, signals: DataFrame) -> DataFrame:
        """Return ``key`` and a ``score`` in [0, 1] for each row from :func:`quality_signals`."""
        terms = (
            F.col("features")[i] * self.weights[name] for i, name in enumerate(SIGNALS)
        )
        margin = sum(terms, F.lit(self.intercept))
        return signals.select("key", ((1 + F.tanh(margin / 2)) / 2).alias("score"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model."""
        return cls(**read_json(spark, path))


def quality_signals(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of ``key`` and ``features`` for training and scoring."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            offsets = np.arange(len(batch) + 1) * len(SIGNALS)
            features = to_list_array(offsets, compute_signals(batch["text"]).ravel())
            yield pa.record_batch({"key": batch["key"], "features": features})

    schema = f"key {KEY_TYPE}, features array<float>"
    return materialize(map_batches(select_key_and_text(docs), extract_features, schema))


def fit_quality_model(signals: DataFrame, trusted_docs: DataFrame) -> QualityModel:
    """Fit a model on ``signals``, treating each ``doc_id`` in ``trusted_docs`` as a positive."""
    positive_labels = trusted_docs.select(
        "doc_id", F.lit(True).alias("trusted")
    ).distinct()
    train_df = (
        signals.select("key.*", "features")
        .distinct()
        .join(positive_labels, "doc_id", "left")
        .groupBy("text_hash", "features")
        .agg((F.count("trusted") > 0).alias("trusted"))
        .drop("text_hash")
    )
    weights, prior = fit_positive_unlabelled(materialize(train_df), len(SIGNALS))
    intercept, *weights = weights.tolist()
    return QualityModel(intercept, dict(zip(SIGNALS, weights)), prior)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on the non-holdout rows and return ``key`` and ``score`` for every row.

    Documents whose ``labels.quality`` is 1 are trusted. All others are treated as unlabelled.
    """
    signals = quality_signals(docs)
    train_df = signals.filter(~is_held_out(F.col("key.doc_id")))
    return fit_quality_model(train_df, labels.filter(F.col("quality") == 1)).score(
        signals
    )
