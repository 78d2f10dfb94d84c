"""An end-to-end model that maps typed account rows to verdicts."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.concurrency import run_concurrently
from botsieve.domain import FLAGS, LABEL, LABELS, NUMBERS, SEED, TEXTS
from botsieve.functions.values import verdict
from botsieve.models.families import FAMILIES, ModelFamily, Hyperparameters, predict
from botsieve.models.options import TrainingOptions
from botsieve.models.preprocessing import Preprocessing, fit_preprocessing
from botsieve.models.split import TrainTestSplit
from botsieve.operators.training_rows import has_all_numbers
from botsieve.storage.commits import CommitFolder

# Input columns for each feature set, in feature vector order.
FEATURE_SETS = {
    "numeric": (*FLAGS, *NUMBERS),
    "text": TEXTS,
    "combined": (*FLAGS, *NUMBERS, *TEXTS),
}


@dataclass(frozen=True)
class AccountModel:
    """A classifier bundled with its preprocessing, so that models are interchangeable.

    ``options`` and ``notes`` are saved with the model. Hyperparameter search records its parameter
    sets and their AUC scores in ``notes``. Compute account ages relative to ``options.as_of``
    before scoring.
    """

    feature_set: str
    family: ModelFamily
    preprocessing: Preprocessing
    classifier: Model
    options: TrainingOptions
    notes: Mapping[str, Any] = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_human`` and ``verdict`` columns.

        No label is required. Rows with a null numeric feature get an unknown verdict.
        """
        predictions = predict(self.classifier, self.preprocessing.transform(df))
        p_human = F.when(has_all_numbers(), F.col("p_human")).alias("p_human")
        scored = predictions.select(*df.columns, p_human)
        return scored.withColumn("verdict", verdict(F.col("p_human")))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``. Readers see the previous model until the write commits."""
        with CommitFolder(spark, folder).writing(
            feature_set=self.feature_set,
            family=self.family.name,
            labels=LABELS,
            inputs=FEATURE_SETS[self.feature_set],
            options=self.options.to_json(),
            notes=dict(self.notes),
        ) as path:
            run_concurrently(
                spark,
                lambda: self.preprocessing.save(spark, f"{path}/preprocessing"),
                lambda: self.classifier.save(f"{path}/classifier"),
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AccountModel":
        """Load the latest committed model from ``folder``."""
        commit = CommitFolder(spark, folder).latest()
        metadata = commit.notes
        if tuple(metadata["labels"]) != LABELS:
            raise ValueError(
                f"the model in {folder} has the labels {metadata['labels']}"
            )
        family = FAMILIES[metadata["family"]]
        preprocessing, classifier = run_concurrently(
            spark,
            lambda: Preprocessing.load(spark, f"{commit.path}/preprocessing"),
            lambda: family.model.load(f"{commit.path}/classifier"),
        )
        options = TrainingOptions.from_json(metadata["options"])
        return cls(
            metadata["feature_set"],
            family,
            preprocessing,
            classifier,
            options,
            metadata["notes"],
        )


def train_model(
    split: TrainTestSplit,
    feature_set: str,
    family: ModelFamily,
    params: Hyperparameters | None = None,
    stop_words: Collection[str] = (),
    seed: int = SEED,
) -> AccountModel:
    """Fit the preprocessing and classifier on the training set."""
    split.require_train_rows()
    features_col = family.input_for(feature_set)
    preprocessing, train = fit_preprocessing(
        features_col, split.train, stop_words, seed, split.options
    )
    train = split.arranged(
        train.select("id", LABEL, features_col), family.rows_per_task
    )
    classifier = family.fit(train, features_col, params, seed)
    return AccountModel(feature_set, family, preprocessing, classifier, split.options)
