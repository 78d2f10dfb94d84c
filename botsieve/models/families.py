"""The four classifier families, their fixed parameters and their hyperparameter grids."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.ml import Estimator, Model, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.domain import HUMAN, LABEL, LABELS, SEED
from botsieve.models.factorization import fit_machine
from botsieve.models.preprocessing import COMBINED, INDEXED, MINMAX, STANDARDIZED, TEXT
from botsieve.models.split import ROWS_PER_HEAVY_TASK, ROWS_PER_LIGHT_TASK
from botsieve.models.tree_inputs import fit_trees

Hyperparameters = Mapping[str, Any]

FEATURE_SETS = ("combined", "numeric", "text")

# Maps the hyperparameter names used in reports to Spark ML parameter names.
_SPARK_PARAM_NAMES = {
    "penalty": "regParam",
    "l1_share": "elasticNetParam",
    "max_depth": "maxDepth",
    "n_trees": "numTrees",
    "step_size": "stepSize",
}


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type. ``numeric_input`` is its feature column for the numeric feature set."""

    name: str
    estimator: type
    model: type
    fixed: Hyperparameters
    numeric_input: str
    grid: Mapping[str, tuple]
    rows_per_task: int
    fitter: Callable[[Estimator, DataFrame], Model]

    def settings(self) -> dict[int, Hyperparameters]:
        """Return grid combinations by 1-based ``setting_no``. The last parameter varies fastest."""
        combinations = product(*self.grid.values())
        return {
            i: dict(zip(self.grid, values)) for i, values in enumerate(combinations, 1)
        }

    def input_for(self, feature_set: str) -> str:
        """Return the feature vector column this family uses for a feature set."""
        return {"combined": COMBINED, "numeric": self.numeric_input, "text": TEXT}[
            feature_set
        ]

    def fit(
        self,
        train_df: DataFrame,
        features_col: str,
        params: Hyperparameters | None = None,
        seed: int = SEED,
    ) -> Model:
        """Fit a model on rows with ``account_type`` and the vector column ``features_col``."""
        return self.fitter(
            self.configured(features_col, params, seed),
            to_labelled_examples(train_df, features_col),
        )

    def configured(
        self, features_col: str, params: Hyperparameters | None, seed: int
    ) -> Estimator:
        """Build the estimator from the fixed parameters, overridden by ``params``."""
        overrides = {
            _SPARK_PARAM_NAMES.get(name, name): value
            for name, value in (params or {}).items()
        }
        estimator = self.estimator(
            featuresCol=features_col, **{**self.fixed, **overrides}
        )
        if estimator.hasParam("seed"):
            estimator.setSeed(seed)
        return estimator


def to_labelled_examples(train_df: DataFrame, features_col: str) -> DataFrame:
    """Select the vector column ``features_col`` and a binary ``label``.

    Human is always class 1. Indexing classes by frequency would invert the meaning of every
    probability whenever the majority class changes.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
    label = (
        (F.col(LABEL) == HUMAN).cast("double").alias("label", metadata=label_metadata)
    )
    return train_df.select(features_col, label)


class _LazyForestModel(classification.RandomForestClassificationModel):
    """A random forest model that loads its trees lazily.

    Unless ``trees`` is a plain property, PySpark wraps every tree during parameter discovery.
    That costs thousands of JVM calls per forest, a third of the runtime of a small grid search.
    """

    @property
    def trees(self) -> list[classification.DecisionTreeClassificationModel]:
        return super().trees


class _LazyForestClassifier(classification.RandomForestClassifier):
    def _create_model(self, java_model: Any) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def _fit_logistic(
    estimator: classification.LogisticRegression, examples: DataFrame
) -> Model:
    """Fit, falling back to multinomial on single-class data, where binomial always predicts 1."""
    model = estimator.fit(examples)
    if math.isinf(model.intercept):
        return estimator.setFamily("multinomial").fit(examples)
    return model


# Fixed parameters and hyperparameter grid for each family.
LOGISTIC = ModelFamily(
    "logistic",
    classification.LogisticRegression,
    classification.LogisticRegressionModel,
    fixed={"maxIter": 100},
    numeric_input=STANDARDIZED,
    grid={"penalty": (0.0, 0.05, 0.1), "l1_share": (0.0, 0.5, 1.0)},
    rows_per_task=ROWS_PER_LIGHT_TASK,
    fitter=_fit_logistic,
)
TREE = ModelFamily(
    "tree",
    classification.DecisionTreeClassifier,
    classification.DecisionTreeClassificationModel,
    fixed={"maxDepth": 5, "impurity": "gini", "maxBins": 32},
    numeric_input=INDEXED,
    grid={"max_depth": (3, 5, 8), "impurity": ("gini", "entropy")},
    rows_per_task=ROWS_PER_HEAVY_TASK,
    fitter=fit_trees,
)
FOREST = ModelFamily(
    "forest",
    _LazyForestClassifier,
    classification.RandomForestClassificationModel,
    # Cache node IDs to avoid traversing every tree again at each level. The trees are unchanged.
    fixed={
        **TREE.fixed,
        "numTrees": 20,
        "featureSubsetStrategy": "sqrt",
        "cacheNodeIds": True,
    },
    numeric_input=INDEXED,
    grid={"max_depth": (3, 5, 8), "n_trees": (10, 50, 100)},
    rows_per_task=ROWS_PER_HEAVY_TASK,
    fitter=fit_trees,
)
FM = ModelFamily(
    "fm",
    classification.FMClassifier,
    classification.FMClassificationModel,
    fixed={"factorSize": 8, "stepSize": 1.0, "maxIter": 100},
    numeric_input=MINMAX,
    grid={"step_size": (0.001, 0.002, 0.005, 0.01)},
    rows_per_task=ROWS_PER_LIGHT_TASK,
    fitter=fit_machine,
)
FAMILIES = {family.name: family for family in (LOGISTIC, TREE, FOREST, FM)}

# Hyperparameters of the forest deployed to the site.
SITE_HYPERPARAMETERS = {"max_depth": 8, "n_trees": 100}


def drop_inactive_params(params: Hyperparameters) -> Hyperparameters:
    """Reset ``l1_share`` to 0 when ``penalty`` is 0, since it then has no effect on the fit."""
    return {**params, "l1_share": 0.0} if params.get("penalty") == 0 else params


def predict(classifier: Model, df: DataFrame) -> DataFrame:
    """Add ``p_human`` to rows that have the classifier's feature vector."""
    return classifier.transform(df).withColumn(
        "p_human", vector_to_array("probability")[1]
    )
