"""Tests comparing blockwise factorization machine training with Spark's row-wise implementation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors

from botsieve.domain import LABEL, LABELS, SEED
from botsieve.models.families import FM, predict
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def examples(spark):
    """Return rows labelled by the product of two features plus noise. One feature is always zero."""
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(300, 5)) * [1, 1, 1, 1, 0]
    labels = (inputs[:, 0] * inputs[:, 1] > rng.normal(size=300)).tolist()
    rows = [
        (i, Vectors.dense(inputs[i]), float(y), LABELS[y]) for i, y in enumerate(labels)
    ]
    return (
        spark.createDataFrame(rows, ["id", "inputs", "label", LABEL])
        .coalesce(2)
        .checkpoint()
    )


@pytest.mark.parametrize(
    "setting", [{"maxIter": 20}, {"stepSize": 0.05, "tol": 0.05, "regParam": 0.01}]
)
def test_blockwise_fit_matches_spark_fm_classifier(examples, monkeypatch, setting):
    monkeypatch.setattr("botsieve.functions.machine_gradients._BLOCK_VALUES", 200)
    reference_model = FMClassifier(
        featuresCol="inputs", seed=SEED, **{**FM.fixed, **setting}
    ).fit(examples)
    monkeypatch.setattr(
        FMClassifier, "_fit", lambda *_: pytest.fail("fitted row by row")
    )
    model = FM.fit(examples, "inputs", setting)
    assert model.factors.toArray() == pytest.approx(
        reference_model.factors.toArray(), abs=1e-9
    )
    assert_same_rows(
        *(
            predict(fitted, examples)["id", "p_human"]
            for fitted in (model, reference_model)
        )
    )
