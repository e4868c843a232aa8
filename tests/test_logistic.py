"""Logistic regression on principal components: learnt from sparse vectors, with the answers of Spark's own.

All rows are made up.
"""

import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cepage.operators import features, logistic, models
from cepage.plans import models as plans
from cepage.plans.models import ModelInput, model_pipeline


def made_up(spark, classes, count=400, width=30):
    chance = random.Random(classes)
    rows = []
    for _ in range(count):
        label = chance.randrange(classes)
        slots = {chance.randrange(width - 1) for _ in range(5)} | ({label} if chance.random() < 0.6 else set())
        rows.append((float(label), Vectors.sparse(width, {slot: 1 + chance.random() for slot in slots})))
    table = spark.createDataFrame(rows, ["label_index", "features"]).withColumn("split", F.lit("train")).cache()
    components = features.pca(table, "features", "pca", 12)
    return ModelInput(components.transform(table), [str(i) for i in range(classes)], components)


@pytest.mark.parametrize("classes", [2, 4])
@pytest.mark.parametrize("settings", [{"maxIter": 30}, {"regParam": 0.05, "elasticNetParam": 0.3}])
def test_components_are_learnt_from_sparse_vectors(spark, monkeypatch, classes, settings):
    monkeypatch.setattr(logistic, "DENSE_BYTES", 0)
    data = made_up(spark, classes)
    pipe = model_pipeline("logistic_regression", data.frame, data.components, **settings)
    assert isinstance(pipe.getStages()[-1], models.ComponentRegression)
    plain = model_pipeline("logistic_regression", data.frame, **settings)
    found, expected = ([row.probability.toArray() for row in stages.fit(data.train).transform(data.frame).collect()]
                       for stages in (pipe, plain))
    assert np.allclose(found, expected, atol=0.01)


def test_all_folds_and_settings_are_learnt_in_one_search(spark, monkeypatch):
    data = made_up(spark, 3, count=600)
    frame = data.frame.withColumn("fold", (F.monotonically_increasing_id() % 3).cast("int")).cache()
    rows = ModelInput(frame, data.labels, data.components)
    axes = {"regParam": [0.0, 0.05], "elasticNetParam": [0.0, 0.3], "maxIter": [3, 40]}
    expected = plans._tune(rows, "logistic_regression", axes)
    packed, pack = [], logistic.ComponentRegression._packed
    monkeypatch.setattr(logistic, "DENSE_BYTES", 0)
    monkeypatch.setattr(logistic.ComponentRegression, "_packed", lambda *given: packed.append(1) or pack(*given))
    found = plans._tune(rows, "logistic_regression", axes)
    assert len(packed) == 2  # once for all folds, once for the chosen model
    assert found.settings == expected.settings
    # Spark's search takes other steps, so models that are stopped early are left out.
    assert np.allclose(found.accuracies[1::2], expected.accuracies[1::2], atol=0.02)


def test_components_of_few_values_stay_categories(spark):
    rows = [(float(i % 2), Vectors.dense(3.0 + 2 * (i % 2), 1.0)) for i in range(40)]
    table = spark.createDataFrame(rows, ["label_index", "features"])
    components = features.pca(table, "features", "pca", 2)
    pipe = model_pipeline("logistic_regression", components.transform(table), components)
    assert not isinstance(pipe.getStages()[-1], models.ComponentRegression)


def test_few_components_are_learnt_from_a_table_without_their_axes(spark, monkeypatch):
    plans, fit = [], LogisticRegression._fit

    def noted(self, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return fit(self, rows)

    monkeypatch.setattr(LogisticRegression, "_fit", noted)
    monkeypatch.setattr(logistic, "AXES_BYTES", 0)
    data = made_up(spark, 3)
    model_pipeline("logistic_regression", data.frame, data.components, maxIter=5).fit(data.train)
    assert len(plans) == 1 and "UDF" not in plans[0]


def test_extractors_are_compared_without_keeping_their_axes(spark, monkeypatch):
    data = made_up(spark, 3)
    frame = data.frame.unionByName(data.frame.withColumn("split", F.lit("test")))
    monkeypatch.setattr(plans, "model_input", lambda *_: ModelInput(frame, data.labels, data.components))
    found = plans.compare_feature_extractors(spark, "")
    assert "UDF" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(row.extractor, row.n_test) for row in found.collect()] == [("count", 400), ("hash", 400), ("word2vec", 400)]
