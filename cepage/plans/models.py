"""Variety classifiers on review features: fit, tune, score, compare, ensemble.

Model input is ``review_features`` (prepared reviews reduced by PCA), a
label index by descending variety frequency, and the hash split on
``review_id``.  Models are fitted on the training side only; folds for
cross-validation come from a second hash of ``review_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCAModel, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepage.functions.keys import fold_of, split_side
from cepage.operators import bayes, classes, ensemble, features, metrics, text_classifier
from cepage.operators import models as m
from cepage.operators.rows import UNUSED_REVIEW_COLUMNS, cast_columns, drop_columns, drop_nulls
from cepage.plans.features import index_label, prepared_rows, reduced_features
from cepage.plans.reviews import LABEL, REVIEWS, TEXT
from cepage.session import checkpoint_dir, store
from cepage.sources import read_table

FOLDS = 3
LR_GRID = {"regParam": [0.0, 0.1], "elasticNetParam": [0.0, 0.1, 0.3], "maxIter": [70, 100]}
TREE_GRID = {"maxDepth": [5, 7], "impurity": ["entropy", "gini"], "maxBins": [25, 35]}
NB_SMOOTHING_GRID = (0.5, 1.0, 2.0)


class ModelInput:
    """Features, label dictionary and sides of one run, and the reduction that made the features."""

    def __init__(self, frame: DataFrame, labels: list[str], components: PCAModel | None = None):
        self.frame = frame
        self.labels = labels
        self.components = components
        self.train = frame.where(F.col("split") == "train")
        self.test = frame.where(F.col("split") == "test")


def model_input(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD,
                text_features: str = "tfidf") -> ModelInput:
    label_table = index_label(spark, source_dir, threshold)
    labels = [r[LABEL] for r in label_table.orderBy("variety_index").select(LABEL).collect()]
    if not labels:
        raise ValueError(f"no {LABEL} has more than {threshold} rows; pass a lower threshold")
    feats, components = reduced_features(spark, source_dir, threshold, text_features)
    frame = (feats.withColumn("label_index", bayes.decode_index(F.col(LABEL), labels))
             .withColumn("split", split_side(F.col("review_id")))
             .withColumn("fold", fold_of(F.col("review_id"), FOLDS)))
    data = ModelInput(frame, labels, components)
    m.require_classes(data.train, "label_index", len(labels))
    return data


def fitted_indexer(rows: DataFrame, max_bins: int | None = None, max_categories: int = 20):
    """VectorIndexer fitted on all rows to be scored; fails when a categorical slot has more values than ``max_bins``."""
    model = VectorIndexer(inputCol="pca", outputCol="features_ix", maxCategories=max_categories).fit(rows)
    widest = max((len(v) for v in model.categoryMaps.values()), default=0)
    if max_bins is not None and widest > max_bins:
        raise ValueError(f"a categorical slot has {widest} values, more than maxBins={max_bins}")
    return model


def model_pipeline(name: str, rows: DataFrame, components: PCAModel | None = None, **params) -> Pipeline:
    if name == "naive_bayes":
        return m.pipeline(name, "pca", **params)
    max_bins = params.get("maxBins", 32) if name in ("decision_tree", "random_forest") else None
    indexer = fitted_indexer(rows, max_bins)
    return Pipeline(stages=[indexer, m.component_estimator(name, components, indexer, **params)])


def _predictions(data: ModelInput, name: str, **params) -> DataFrame:
    model = model_pipeline(name, data.frame, data.components, **params).fit(data.train)
    scored = m.score(model, data.test, data.labels)
    return scored.select("review_id", LABEL, F.col("predicted_label").alias("predicted_variety"), "probability")


def logistic_regression_model(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Test reviews scored by multinomial logistic regression on the PCA features."""
    return _predictions(model_input(spark, source_dir, threshold), "logistic_regression")


def train_variety_classifier(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """The whole path end to end: raw reviews to logistic-regression predictions on the test side."""
    return logistic_regression_model(spark, source_dir, threshold)


def decision_tree_model(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Test reviews scored by a depth-5 Gini decision tree."""
    return _predictions(model_input(spark, source_dir, threshold), "decision_tree")


def random_forest_model(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Test reviews scored by a 20-tree random forest."""
    return _predictions(model_input(spark, source_dir, threshold), "random_forest")


def hashed_feature_classifier(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Logistic regression on PCA of IDF-weighted hashed term counts."""
    return _predictions(model_input(spark, source_dir, threshold, "hashed"), "logistic_regression")


def word2vec_feature_classifier(spark: SparkSession, source_dir: str,
                                threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Logistic regression on PCA of mean word vectors."""
    return _predictions(model_input(spark, source_dir, threshold, "word2vec"), "logistic_regression")


def reviews_by_role(df: DataFrame, categories: Sequence[str] = (), labelled: bool = True) -> DataFrame:
    """Reviews that pass the rules for incomplete rows and points, in the form of ``text_classifier.by_role``.

    Of the columns that classifiers do not use, those named in ``categories`` are
    kept.  Without ``labelled`` the variety does not have to be there.
    """
    unused = [name for name in UNUSED_REVIEW_COLUMNS if name not in categories]
    complete = drop_nulls(drop_columns(df if labelled else df.drop(LABEL), unused))
    typed = cast_columns(complete).where(F.col("points").isNotNull())
    keys = {"review_id": "review_id", "loaded_at": "loaded_at", **({LABEL: LABEL} if labelled else {})}
    return text_classifier.by_role(typed, keys, TEXT, ["country", *categories], ["points"])


class ReviewClassifier(NamedTuple):
    """A fitted classifier, its varieties in label order, and all prepared reviews."""

    model: PipelineModel
    labels: list[str]
    reviews: DataFrame


def fit_review_classifier(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD,
                          categories: Sequence[str] = ()) -> ReviewClassifier:
    """Fit features on all prepared reviews, and logistic regression on the training side."""
    df = read_table(spark, source_dir, REVIEWS)
    labels = text_classifier.frequent_labels(df, LABEL, threshold)
    if not labels:
        raise ValueError(f"no {LABEL} has more than {threshold} rows; pass a lower threshold")
    checkpoint_dir(spark)
    label_index = bayes.decode_index(F.col(LABEL), labels)
    prepared = (reviews_by_role(df.where(label_index.isNotNull()), categories).withColumn("label_index", label_index)
                .withColumn("split", split_side(F.col("review_id"))).checkpoint())
    train = prepared.where("split = 'train'")
    m.require_classes(train, "label_index", len(labels))
    return ReviewClassifier(text_classifier.fit_classifier(train, text_classifier.fit_features(prepared)), labels, prepared)


def taster_feature_classifier(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD,
                              categories: Sequence[str] = ("taster_twitter_handle",)) -> DataFrame:
    """Test reviews scored with further categories beside the country, such as who tasted the wine."""
    fitted = fit_review_classifier(spark, source_dir, threshold, categories)
    scored = m.score(fitted.model, fitted.reviews.where("split = 'test'"), fitted.labels)
    return scored.select("review_id", LABEL, F.col("predicted_label").alias("predicted_variety"), "probability")


def backtest_variety_classifier(spark: SparkSession, source_dir: str,
                                threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Per half-year: how well a classifier of all earlier reviews names the varieties that land in it.

    Reviews that had landed before are not asked again.  ``baseline`` is the share of
    the variety that was most frequent until then.  Texts are prepared once for all periods.
    """
    checkpoint_dir(spark)
    df = read_table(spark, source_dir, REVIEWS)
    month = F.when(F.month("loaded_at") > 6, 7).otherwise(1)
    period_start = F.make_date(F.year("loaded_at"), month, F.lit(1))
    df = df.withColumn("period", period_start)
    prepared = store(reviews_by_role(df).withColumn("period", period_start))
    report = []
    for (period,) in df.select("period").distinct().orderBy("period").collect():
        history = df.where(F.col("period") < F.lit(period))
        frequent = text_classifier.frequent_labels(history, LABEL, threshold)
        if len(frequent) < 2:
            continue
        train = prepared.where((F.col("period") < F.lit(period)) & bayes.decode_index(F.col(LABEL), frequent).isNotNull())
        train = train.drop("period")
        labels = text_classifier.frequent_labels(train, LABEL, 0)
        label_index = bayes.decode_index(F.col(LABEL), labels)
        landed = prepared.where((F.col("period") == F.lit(period)) & label_index.isNotNull()).drop("period")
        fresh = landed.join(history.select("review_id").distinct(), "review_id", "left_anti")
        test = fresh.withColumn("label_index", label_index).checkpoint()
        if len(labels) < 2 or test.isEmpty():
            continue
        model = text_classifier.fit_classifier(train.withColumn("label_index", label_index), text_classifier.fit_features(train))
        report.append((period, train.count(), *model.transform(test).agg(
            F.count(F.lit(1)), F.avg(metrics.correct("label_index")), F.avg((F.col("label_index") == 0).cast("double"))).first()))
    return spark.createDataFrame(report, "period_start date, n_train bigint, n_test bigint, accuracy double, baseline double")


EXTRACTORS = {"count": "tfidf", "hash": "hashed", "word2vec": "word2vec"}


def compare_feature_extractors(spark: SparkSession, source_dir: str,
                               threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Test metrics of the same classifier on term counts, hashed terms and word vectors.

    The three rows are gathered as they are computed, so that no query plan holds
    more than one extractor's principal axes.
    """
    found = []
    for name, kind in EXTRACTORS.items():
        data = model_input(spark, source_dir, threshold, kind)
        scored = model_pipeline("logistic_regression", data.frame, data.components).fit(data.train).transform(data.test)
        report = metrics.classification_report(scored.withColumn("extractor", F.lit(name)), ["extractor"], "label_index")
        found += report.select("extractor", "n", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1").collect()
    return spark.createDataFrame(found, "extractor string, n_test bigint, accuracy double, weighted_precision double, "
                                        "weighted_recall double, weighted_f1 double")


class Tuned(NamedTuple):
    """The grid's settings with their mean accuracies, the best one's place, and its model."""

    settings: list[dict]
    accuracies: list[float]
    best: int
    model: PipelineModel


def effective(settings: dict) -> tuple:
    """Settings that act alike give the same value: without regularisation its mix has no effect."""
    return tuple((name, value) for name, value in settings.items()
                 if name != "elasticNetParam" or settings.get("regParam") != 0)


def _tune(data: ModelInput, name: str, axes: dict) -> Tuned:
    """Cross-validate each grid point, fitting those that act alike once."""
    m.require_classes_in_folds(data.train, "label_index", "fold", FOLDS)
    pipe = model_pipeline(name, data.frame, data.components)
    clf = pipe.getStages()[-1]
    points = m.grid(clf, axes)
    settings = [{axis: point[clf.getParam(axis)] for axis in axes} for point in points]
    different: dict[tuple, int] = {}
    for i, values in enumerate(settings):
        different.setdefault(effective(values), i)
    together = isinstance(clf, m.ComponentRegression) and clf.learns_together(data.train)
    validate = m.cross_validate_together if together else m.cross_validate
    cv = validate(pipe, [points[i] for i in different.values()], data.train, "fold", FOLDS)
    measured = dict(zip(different, map(float, cv.avgMetrics)))
    accuracies = [measured[effective(values)] for values in settings]
    return Tuned(settings, accuracies, accuracies.index(max(accuracies)), cv.bestModel)


def _grid_table(spark: SparkSession, tuned: Tuned, columns: dict) -> DataFrame:
    rows = [(*values.values(), accuracy, i == tuned.best)
            for i, (values, accuracy) in enumerate(zip(tuned.settings, tuned.accuracies))]
    schema = ", ".join(f"{col} {kind}" for col, kind in columns.items()) + ", mean_accuracy double, chosen boolean"
    return spark.createDataFrame(rows, schema)


def tune_logistic_regression(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Mean 3-fold accuracy of each logistic-regression grid point; the best is refitted."""
    data = model_input(spark, source_dir, threshold)
    return _grid_table(spark, _tune(data, "logistic_regression", LR_GRID),
                       {"reg_param": "double", "elastic_net_param": "double", "max_iter": "int"})


def tune_decision_tree(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Mean 3-fold accuracy of each decision-tree grid point; the best is refitted."""
    data = model_input(spark, source_dir, threshold)
    return _grid_table(spark, _tune(data, "decision_tree", TREE_GRID),
                       {"max_depth": "int", "impurity": "string", "max_bins": "int"})


def tune_random_forest(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Mean 3-fold accuracy of each random-forest grid point; the best is refitted."""
    data = model_input(spark, source_dir, threshold)
    return _grid_table(spark, _tune(data, "random_forest", TREE_GRID),
                       {"max_depth": "int", "impurity": "string", "max_bins": "int"})


def _accuracy(model, df: DataFrame) -> float:
    scored = model.transform(df)
    return scored.agg(F.avg(metrics.correct("label_index"))).collect()[0][0]


def score_best_model(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Each tuned winner's settings, test accuracy and error, and train error."""
    data = model_input(spark, source_dir, threshold)
    rows = []
    for name, axes in (("logistic_regression", LR_GRID), ("decision_tree", TREE_GRID),
                       ("random_forest", TREE_GRID)):
        tuned = _tune(data, name, axes)
        settings = ",".join(f"{axis}={value}" for axis, value in tuned.settings[tuned.best].items())
        test_acc = _accuracy(tuned.model, data.test)
        train_acc = _accuracy(tuned.model, data.train)
        rows.append((name, settings, float(test_acc), float(1.0 - test_acc), float(1.0 - train_acc)))
    return spark.createDataFrame(
        rows, "model string, settings string, test_accuracy double, test_error double, train_error double")


def _report_rows(model, data: ModelInput, name: str, variant: str) -> DataFrame:
    scored = model.transform(data.frame).select("split", "label_index", "prediction")
    tagged = scored.withColumn("model", F.lit(name)).withColumn("variant", F.lit(variant))
    test_report = metrics.classification_report(tagged.where(F.col("split") == "test"), ["model", "variant"],
                                                "label_index")
    errors = metrics.overfit_report(tagged, ["model", "variant"], label="label_index")
    return test_report.join(errors, ["model", "variant"]).select(
        "model", "variant", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
        "train_error", "test_error")


REPORT_COLUMNS = ("model", "variant", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
                  "train_error", "test_error")


def variety_model_report(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Base and tuned metrics of the four classifiers (naive Bayes untuned): seven rows.

    Each model's figures come from one aggregate over its scored rows and are
    a single row; the seven rows are gathered as they are computed, which
    keeps every query plan small.
    """
    data = model_input(spark, source_dir, threshold)
    rows = []
    for name in m.MODEL_ORDER:
        base = model_pipeline(name, data.frame, data.components).fit(data.train)
        rows.extend(_report_rows(base, data, name, "base").collect())
    for name, axes in (("logistic_regression", LR_GRID), ("decision_tree", TREE_GRID),
                       ("random_forest", TREE_GRID)):
        rows.extend(_report_rows(_tune(data, name, axes).model, data, name, "tuned").collect())
    schema = "model string, variant string, " + ", ".join(f"{c} double" for c in REPORT_COLUMNS[2:])
    return spark.createDataFrame([tuple(r[c] for c in REPORT_COLUMNS) for r in rows], schema)


def ensemble_variety_classifier(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Each test review answered by the most confident of three base models."""
    data = model_input(spark, source_dir, threshold)
    members = ("logistic_regression", "decision_tree", "random_forest")
    indexer = fitted_indexer(data.frame, max_bins=32)
    train, scored = indexer.transform(data.train), indexer.transform(data.test)
    answers = []
    for rank, name in enumerate(members):
        outputs = {f"{kind}Col": f"{name}_{kind}" for kind in ("probability", "prediction", "rawPrediction")}
        scored = m.component_estimator(name, data.components, indexer, **outputs).fit(train).transform(scored)
        answers.append(F.struct(ensemble.confidence(features.to_array(f"{name}_probability")).alias("confidence"),
                                F.lit(-rank).alias("rank"), F.lit(name).alias("model"),
                                F.col(f"{name}_prediction").alias("prediction")))
    best = scored.select("review_id", LABEL, F.greatest(*answers).alias("best"))
    return best.select("review_id", LABEL, m.decode(F.col("best.prediction"), data.labels).alias("predicted_variety"),
                       F.col("best.model").alias("chosen_model"), "best.confidence")


def _nb_rows(spark: SparkSession, source_dir: str, threshold: float) -> DataFrame:
    prepared = prepared_rows(spark, source_dir, threshold)
    return prepared.withColumn("split", split_side(F.col("review_id")))


def naive_bayes_model(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Log priors and log likelihoods of multinomial naive Bayes on train-side term counts."""
    train = _nb_rows(spark, source_dir, threshold).where(F.col("split") == "train")
    vocab = features.build_vocabulary(train, "stemmed", 4000)
    params = bayes.parameters(train, "stemmed", LABEL, vocab)
    return params.select(LABEL, "term", "log_prior", "log_likelihood")


def naive_bayes_predict(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD) -> DataFrame:
    """Test-side reviews scored by naive Bayes on term counts."""
    rows = _nb_rows(spark, source_dir, threshold)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    scored = bayes.fit_and_score(train, test, "stemmed", LABEL, 4000)
    return scored.select("review_id", LABEL, "probability", "prediction",
                         F.col("predicted_label").alias("predicted_variety"))


def explain_predictions(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD,
                        terms: int = 5) -> DataFrame:
    """The words that decided each test review's naive Bayes answer against its closest rival."""
    reviews = _nb_rows(spark, source_dir, threshold).select("review_id", "loaded_at", LABEL, "stemmed", "split")
    fitted = bayes.fit(reviews.where("split = 'train'"), "stemmed", LABEL, 4000)
    found = bayes.explain(fitted, reviews.where("split = 'test'").drop("split"), "stemmed", terms)
    return found.select("review_id", "loaded_at", LABEL, F.col("predicted_label").alias("predicted_variety"), "runner_up",
                        "position", "term", "weight")


def cross_validate_naive_bayes(spark: SparkSession, source_dir: str, threshold: float = classes.CLASS_THRESHOLD,
                               grid: tuple = NB_SMOOTHING_GRID) -> DataFrame:
    """Mean 3-fold accuracy of naive Bayes for each smoothing value; the best is marked."""
    rows = _nb_rows(spark, source_dir, threshold).where(F.col("split") == "train") \
        .withColumn("fold", fold_of(F.col("review_id"), FOLDS))
    m.require_classes_in_folds(rows, LABEL, "fold", FOLDS)
    accuracies = bayes.cross_validate(rows, "stemmed", LABEL, "fold", FOLDS, grid, 4000)
    means = [sum(row) / len(row) for row in accuracies]
    best = means.index(max(means))
    return spark.createDataFrame([(float(s), row, mean, i == best) for i, (s, row, mean) in
                                  enumerate(zip(grid, accuracies, means))],
                                 "smoothing double, fold_accuracy array<double>, mean_accuracy double, best boolean")


def embedding_classifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test accuracy of logistic regression, decision tree and random forest on labelled embedding vectors."""
    emb = read_table(spark, source_dir, "embeddings")
    clean = emb.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())
                      & F.col("label").isNotNull())
    vecs = features.to_vector(clean, "embedding", "pca").withColumn("split", split_side(F.col("vec_id")))
    labels = [r["label"] for r in classes.index_by_frequency(vecs, "label", "i").orderBy("i").collect()]
    vecs = vecs.withColumn("label_index", bayes.decode_index(F.col("label"), labels))
    train, test = vecs.where(F.col("split") == "train"), vecs.where(F.col("split") == "test")
    out = None
    for name in ("logistic_regression", "decision_tree", "random_forest"):
        model = model_pipeline(name, vecs).fit(train)
        acc = (model.transform(test).agg(F.count(F.lit(1)).alias("n_test"),
                                         F.avg(metrics.correct("label_index")).alias("accuracy"))
               .select(F.lit(name).alias("model"), "n_test", "accuracy"))
        out = acc if out is None else out.unionByName(acc)
    return out
