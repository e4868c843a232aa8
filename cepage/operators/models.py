"""Classifier operators on Spark ML: pipelines, checks, scoring, cross-validation.

Each model is a small pipeline -- ``VectorIndexer`` (slots with at most 20
distinct values become categorical), then the classifier -- fitted on the
training side only.  Labels are indexed by descending frequency with ties
by label, and decoded with an array lookup rather than a join.

Splits and folds come from a hash of a stable key (``cepage.functions.keys``)
so they do not depend on partitioning.  Cross-validation uses that fold column
and parallel fits.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler, PCAModel, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepage.operators.logistic import ComponentRegression, keeps_components
from cepage.session import release_shuffles

MODEL_ORDER = ("logistic_regression", "decision_tree", "random_forest", "naive_bayes")
SEED = 12345


class MissingClassError(ValueError):
    """A kept class has no row where a model must learn it."""


def estimator(name: str, features: str = "features_ix", label: str = "label_index", **params):
    """Classifier ``name`` with the library's default settings (overridable)."""
    common = {"featuresCol": features, "labelCol": label}
    if name == "logistic_regression":
        base = dict(maxIter=100, regParam=0.0, elasticNetParam=0.0, tol=1e-6, fitIntercept=True,
                    standardization=True)
        return LogisticRegression(**common, **{**base, **params})
    if name == "decision_tree":
        base = dict(maxDepth=5, maxBins=32, impurity="gini", minInstancesPerNode=1, seed=SEED)
        return DecisionTreeClassifier(**common, **{**base, **params})
    if name == "random_forest":
        base = dict(numTrees=20, maxDepth=5, maxBins=32, impurity="gini", featureSubsetStrategy="auto",
                    bootstrap=True, seed=SEED)
        return RandomForestClassifier(**common, **{**base, **params})
    if name == "naive_bayes":
        base = dict(smoothing=1.0, modelType="multinomial")
        return NaiveBayes(**common, **{**base, **params})
    raise ValueError(f"unknown model {name}")


def component_estimator(name: str, components: PCAModel | None, indexer: VectorIndexerModel, features: str = "features_ix",
                        label: str = "label_index", **params):
    """Classifier ``name`` on principal components; logistic regression reads the vectors that they come from."""
    found = estimator(name, features, label, **params)
    if name != "logistic_regression" or components is None or not keeps_components(indexer):
        return found
    by_component = found._copyValues(ComponentRegression())
    by_component.components = components
    return by_component


def pipeline(name: str, features: str, label: str = "label_index", max_categories: int = 20,
             **params) -> Pipeline:
    """Feature stage plus classifier.

    Naive Bayes gets a min-max scaler (fitted on its training rows) followed
    by a clip into [0, 1], since it rejects negative inputs; the others get
    a ``VectorIndexer``.
    """
    if name == "naive_bayes":
        scaler = MinMaxScaler(inputCol=features, outputCol="features_scaled")
        return Pipeline(stages=[scaler, ClipUnit(inputCol="features_scaled", outputCol="features_ix"),
                                estimator(name, "features_ix", label, **params)])
    indexer = VectorIndexer(inputCol=features, outputCol="features_ix", maxCategories=max_categories)
    return Pipeline(stages=[indexer, estimator(name, "features_ix", label, **params)])


class ClipUnit(Transformer, HasInputCol, HasOutputCol):
    """Clip every vector slot into [0, 1] with built-in array functions."""

    def __init__(self, inputCol: str = "in", outputCol: str = "out"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        clipped = F.transform(vector_to_array(F.col(self.getInputCol())),
                              lambda x: F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(clipped))


def require_classes(train: DataFrame, label: str, n_classes: int, where: str = "the training side") -> None:
    """Fail when some of the ``n_classes`` label indices have no training row."""
    present = train.where(F.col(label).isNotNull()).agg(F.countDistinct(label).alias("k")).collect()[0]["k"]
    if present < n_classes:
        raise MissingClassError(f"{n_classes - present} of {n_classes} kept classes have no row in {where}")


def require_classes_in_folds(train: DataFrame, label: str, fold: str, folds: int) -> None:
    """Fail when a class's training rows all sit in one fold (absent from that fold's training part)."""
    spread = train.groupBy(label).agg(F.countDistinct(fold).alias("n_folds"))
    bad = spread.where(F.col("n_folds") < 2).limit(1).collect()
    if folds > 1 and bad:
        raise MissingClassError(f"class {bad[0][label]} is missing from a fold's training part")


def decode(index: Column, labels: list[str]) -> Column:
    """Label name of a 0-based double index (null when out of range)."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), index.cast("int") + 1)


def score(model: PipelineModel, df: DataFrame, labels: list[str]) -> DataFrame:
    """Add ``probability`` (array), ``prediction`` and ``predicted_label``."""
    scored = model.transform(df)
    return (scored.withColumn("probability", vector_to_array(F.col("probability")))
            .withColumn("predicted_label", decode(F.col("prediction"), labels)))


def accuracy_evaluator(label: str = "label_index") -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction", metricName="accuracy")


class Validated(NamedTuple):
    """The mean accuracy of each grid point, and the best one fitted on all rows."""

    avgMetrics: list[float]
    bestModel: PipelineModel


def cross_validate(pipe: Pipeline, grid: list, train: DataFrame, fold: str = "fold", folds: int = 3,
                   label: str = "label_index", parallelism: int = 2) -> Validated:
    """Fit every grid point on each fold's training part, pick the best mean accuracy, refit on all.

    Each fit reads ``train`` anew.  Spark's ``CrossValidator`` would cache both parts of
    every fold, which for dense features takes many times the space of the table.  Shuffle files
    of a fit are deleted after it, so that they do not add up over the grid.
    """
    evaluator = accuracy_evaluator(label)

    def accuracy(task: tuple[dict, int]) -> float:
        point, held_out = task
        model = pipe.fit(train.where(F.col(fold) != held_out), point)
        found = evaluator.evaluate(model.transform(train.where(F.col(fold) == held_out)))
        del model
        release_shuffles(train.sparkSession)
        return found

    with ThreadPool(parallelism) as pool:
        found = pool.map(inheritable_thread_target(train.sparkSession)(accuracy),
                         [(point, held_out) for point in grid for held_out in range(folds)], chunksize=1)
    means = [sum(found[i:i + folds]) / folds for i in range(0, len(found), folds)]
    return Validated(means, pipe.fit(train, grid[means.index(max(means))]))


def cross_validate_together(pipe: Pipeline, grid: list, train: DataFrame, fold: str = "fold", folds: int = 3) -> Validated:
    """``cross_validate`` for a pipeline that ends in a ``ComponentRegression``: one search learns all folds and points.

    Fitted one by one, each model would pack, shuffle and read the rows anew.
    """
    means = pipe.getStages()[-1].fold_accuracies(train, grid, fold, folds)
    return Validated(means, pipe.fit(train, grid[means.index(max(means))]))


def grid(stage, axes: dict[str, list]) -> list:
    """Cartesian parameter grid over ``axes`` (param name -> values) of ``stage``."""
    builder = ParamGridBuilder()
    for name, values in axes.items():
        builder = builder.addGrid(stage.getParam(name), values)
    return builder.build()
