"""Coefficients of regularised logistic regression models fitted to convergence."""

from typing import Any

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.concurrency import map_concurrently
from botsieve.domain import HUMAN, LABEL, LABELS
from botsieve.models.families import LOGISTIC, Hyperparameters
from botsieve.models.preprocessing import STANDARDIZED, fit_preprocessing
from botsieve.models.split import TrainTestSplit
from botsieve.sources.tables import create_small_table
from botsieve.storage.folders import checkpoint

_CONVERGENCE_PARAMS = {"maxIter": 1000, "tol": 1e-9}
_SCHEMA = """
    setting_no int, penalty double, l1_share double, n_train bigint,
    objective double, intercept double, weights array<double>
"""


def fit_converged_weights(split: TrainTestSplit) -> DataFrame:
    """Return one row per regularised grid setting. Fitting is skipped if a class is missing."""
    spark = split.train.sparkSession
    _, train_df = fit_preprocessing(STANDARDIZED, split.train)
    train_df = checkpoint(train_df.select(LABEL, STANDARDIZED))
    has_both_labels = train_df.select(LABEL).distinct().count() == len(LABELS)

    def fit_setting(grid_entry: tuple[int, Hyperparameters]) -> dict[str, Any]:
        setting_no, params = grid_entry
        fit_result = _fit_to_convergence(train_df, params) if has_both_labels else {}
        return {
            "setting_no": setting_no,
            **params,
            "n_train": split.n_train,
            **fit_result,
        }

    regularised_grid = [
        (i, params) for i, params in LOGISTIC.settings().items() if params["penalty"]
    ]
    return create_small_table(
        spark, map_concurrently(spark, fit_setting, regularised_grid), _SCHEMA
    )


def _fit_to_convergence(train_df: DataFrame, params: Hyperparameters) -> dict[str, Any]:
    model = LOGISTIC.fit(train_df, STANDARDIZED, {**params, **_CONVERGENCE_PARAMS})
    weights = model.coefficients.toArray()
    # rawPrediction holds both class margins; log loss is the softplus of the wrong class's margin.
    margin = vector_to_array("rawPrediction")[(F.col(LABEL) != HUMAN).cast("int")]
    log_loss = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    mean_loss = model.transform(train_df).agg(F.avg(log_loss)).first()[0]
    l1_ratio = params["l1_share"]
    reg_term = (
        l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) / 2 * np.square(weights).sum()
    )
    return {
        "objective": float(mean_loss + params["penalty"] * reg_term),
        "intercept": model.intercept,
        "weights": weights.tolist(),
    }
