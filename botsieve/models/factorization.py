"""Fit factorization machines with one vectorized pass over the data per iteration.

``FMClassifier`` builds a full gradient for every row in every iteration. Here each task sums the
gradients over its cached row blocks. The initialization, AdamW updates, convergence criterion and
resulting model match ``FMClassifier``.
"""

from collections.abc import Sequence

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions import machine_gradients
from botsieve.functions.batches import with_arrow_batch_limit
from botsieve.functions.machine_gradients import (
    gradient_sums,
    packed_blocks,
    split_weights,
)

_BETA1 = 0.9
_BETA2 = 0.999
_EPSILON = 1e-8

# Pickle the gradient kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(machine_gradients)


def fit_machine(estimator: FMClassifier, examples: DataFrame) -> FMClassificationModel:
    """Fit the same model as ``estimator.fit``, up to floating-point summation order."""
    return fit_fm_models(estimator, examples, [estimator.getStepSize()])[0]


def fit_fm_models(
    estimator: FMClassifier, examples: DataFrame, step_sizes: Sequence[float]
) -> list[FMClassificationModel]:
    """Fit one model per step size, sharing each pass over the training data."""
    variants = [estimator.copy().setStepSize(step_size) for step_size in step_sizes]
    is_full_batch_adamw = (
        estimator.getSolver() == "adamW" and estimator.getMiniBatchFraction() == 1
    )
    if not (
        is_full_batch_adamw and estimator.getFitLinear() and estimator.getFitIntercept()
    ):
        return [variant.fit(examples) for variant in variants]

    features = vector_to_array(estimator.getFeaturesCol())
    size_row = examples.select(F.size(features)).first()
    if size_row is None:
        raise ValueError("there are no examples to learn from")
    rows = with_arrow_batch_limit(examples).select(
        F.array_append(features, F.col(estimator.getLabelCol()))
    )
    blocks = rows.mapInArrow(packed_blocks, "block binary").rdd.map(
        lambda row: bytes(row.block)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        model_weights = _run_gradient_descent(
            estimator, blocks, size_row[0], np.array(step_sizes)
        )
    finally:
        blocks.unpersist()
    return [
        _build_model(variant, weights, size_row[0])
        for variant, weights in zip(variants, model_weights)
    ]


def _run_gradient_descent(
    estimator: FMClassifier, blocks: RDD, n_features: int, step_sizes: np.ndarray
) -> np.ndarray:
    """Return the final weights for each step size. Each model stops updating once it converges."""
    weights = np.tile(_init_weights(estimator, n_features), (len(step_sizes), 1))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    is_active = np.ones(len(step_sizes), bool)
    for iteration in range(1, estimator.getMaxIter() + 1):
        gradients = _mean_gradients(blocks, weights, n_features)
        first_moment = _BETA1 * first_moment + (1 - _BETA1) * gradients
        second_moment = _BETA2 * second_moment + (1 - _BETA2) * gradients**2
        denominator = np.sqrt(second_moment / (1 - _BETA2**iteration)) + _EPSILON
        updates = (
            step_sizes[:, None] * (first_moment / (1 - _BETA1**iteration)) / denominator
        )
        updates = (updates + estimator.getRegParam() * weights) * is_active[:, None]
        weights = weights - updates
        tolerance = estimator.getTol() * np.maximum(np.linalg.norm(weights, axis=1), 1)
        is_active &= (iteration == 1) | (np.linalg.norm(updates, axis=1) >= tolerance)
        if not is_active.any():
            break
    return weights


def _mean_gradients(blocks: RDD, weights: np.ndarray, n_features: int) -> np.ndarray:
    """Compute each model's mean gradient, summing in partition order for reproducibility."""
    sums = blocks.mapPartitions(
        lambda partition: [gradient_sums(partition, weights, n_features)]
    ).reduce(np.add)
    return sums[:, :-1] / sums[:, -1:]


def _init_weights(estimator: FMClassifier, n_features: int) -> np.ndarray:
    """Initialize weights using the JVM's RNG, so a seed yields the same factors as in Spark."""
    rng = estimator._new_java_obj("java.util.Random", estimator.getSeed())
    factors = np.array(
        [rng.nextGaussian() for _ in range(n_features * estimator.getFactorSize())]
    )
    return np.concatenate([factors * estimator.getInitStd(), np.zeros(n_features + 1)])


def _build_model(
    estimator: FMClassifier, weights: np.ndarray, n_features: int
) -> FMClassificationModel:
    factors, linear, intercept = split_weights(weights, n_features)
    model = FMClassificationModel._create_from_java_class(
        "org.apache.spark.ml.classification.FMClassificationModel",
        estimator.uid,
        intercept,
        DenseVector(linear),
        DenseMatrix(*factors.shape, factors.ravel(), isTransposed=True),
    )
    return estimator._copyValues(model)
