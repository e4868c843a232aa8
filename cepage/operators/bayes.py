"""Closed-form multinomial naive Bayes on token lists.

Fitting is counting: per class, its row count and the occurrences of each
vocabulary term.  The parameters are

    log_prior_c      = ln((n_c + s) / (n + K s))
    log_likelihood_ct = ln((s_ct + s) / (s_c + V s))

with smoothing ``s``, ``K`` classes and ``V`` vocabulary terms.  The report
of parameters is a DataFrame aggregate over exploded tokens (map-side
combined); scoring uses Spark ML's ``NaiveBayes`` on count vectors, which
fits the same formula and scores rows without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cepage.operators import classes, features
from cepage.operators.models import MissingClassError, decode
from cepage.session import checkpoint_dir, discard, store


def label_table(train: DataFrame, label: str) -> DataFrame:
    """Classes present in ``train`` with ``class_index`` by descending count, ties by label."""
    return classes.index_by_frequency(train, label, "class_index")


def parameters(train: DataFrame, tokens: str, label: str, vocab: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """One row per (class, vocabulary term): log_prior and log_likelihood."""
    labels = label_table(train, label)
    n = F.sum("frequency").over(_all())
    k = F.count(F.lit(1)).over(_all())
    priors = labels.select(label, "class_index",
                           F.log((F.col("frequency") + smoothing) / (n + k * smoothing)).alias("log_prior"))
    terms = vocab.select("term_index", "term")
    vocabulary = features.vocabulary_terms(vocab)  # at most the vocabulary size
    v = len(vocabulary)
    occurrences = (train.select(label, F.explode(tokens).alias("term"))
                   .join(terms, "term")
                   .groupBy(label, "term").agg(F.count(F.lit(1)).alias("s_ct")))
    # Every class row fans out over the bounded vocabulary: K x V rows.
    grid = priors.select(label, "class_index", "log_prior",
                         F.posexplode(F.array(*[F.lit(t) for t in vocabulary])).alias("term_index", "term"))
    full = grid.join(occurrences, [label, "term"], "left").withColumn("s_ct", F.coalesce("s_ct", F.lit(0)))
    s_c = F.sum("s_ct").over(_by(label))
    return full.select(label, "class_index", "term", "term_index", "log_prior",
                       F.log((F.col("s_ct") + smoothing) / (s_c + v * smoothing)).alias("log_likelihood"))


def _all():
    return Window.partitionBy()


def _by(col: str):
    return Window.partitionBy(col)


class FittedBayes(NamedTuple):
    """A fitted model, the counter of its vocabulary, and its classes in index order."""

    counter: CountVectorizerModel
    model: NaiveBayesModel
    labels: list


def _with_tokens(rows: DataFrame, tokens: str) -> DataFrame:
    """Give rows without text an empty list; they are fitted and scored on the priors alone."""
    return rows.withColumn(tokens, F.coalesce(F.col(tokens), F.array().cast("array<string>")))


def fit(train: DataFrame, tokens: str, label: str, vocab_size: int = 4000, smoothing: float = 1.0,
        n_classes: int | None = None) -> FittedBayes:
    """Fit vocabulary, class index and naive Bayes on ``train``."""
    train = _with_tokens(train, tokens)
    labels = [r[label] for r in label_table(train, label).orderBy("class_index").select(label).collect()]
    if n_classes is not None and len(labels) < n_classes:
        raise MissingClassError(f"{n_classes - len(labels)} of {n_classes} classes have no training row")
    counter = features.count_vectorizer(features.build_vocabulary(train, tokens, vocab_size), tokens, "_counts")
    fit_rows = counter.transform(train).withColumn("_label", decode_index(F.col(label), labels))
    model = NaiveBayes(featuresCol="_counts", labelCol="_label", smoothing=smoothing,
                       modelType="multinomial").fit(fit_rows)
    return FittedBayes(counter, model, labels)


def fit_and_score(train: DataFrame, test: DataFrame, tokens: str, label: str, vocab_size: int = 4000,
                  smoothing: float = 1.0, n_classes: int | None = None) -> DataFrame:
    """Fit vocabulary, class index and naive Bayes on ``train``; score ``test``.

    Adds ``probability`` (array), ``prediction`` (class index) and
    ``predicted_label`` to ``test``.
    """
    fitted = fit(train, tokens, label, vocab_size, smoothing, n_classes)
    scored = fitted.model.transform(fitted.counter.transform(_with_tokens(test, tokens)))
    return (scored.withColumn("probability", vector_to_array(F.col("probability")))
            .withColumn("predicted_label", decode(F.col("prediction"), fitted.labels))
            .drop("_counts", "rawPrediction"))


def explain(fitted: FittedBayes, rows: DataFrame, tokens: str, terms: int = 5) -> DataFrame:
    """List the words that decided for each row's class against the next best one.

    A word weighs its count times the difference of its log likelihoods.  Returns
    the rows' own columns, ``predicted_label``, ``runner_up``, ``position``, ``term``
    and ``weight``: for each row the ``terms`` largest weights above 0.
    """
    checkpoint_dir(rows.sparkSession)
    scores = vector_to_array(F.col("rawPrediction"))
    places = F.transform(scores, lambda score, i: F.struct(score.alias("score"), (-i).alias("place")))
    second = F.array_max(F.filter(places, lambda item: -item["place"] != F.col("prediction")))
    scored = (fitted.model.transform(fitted.counter.transform(_with_tokens(rows, tokens)))
              .select(*rows.columns, F.col("prediction").cast("int").alias("_first"), (-second["place"]).alias("_second"),
                      F.monotonically_increasing_id().alias("_row")).checkpoint())
    # One row for each word of the vocabulary.
    likelihoods = rows.sparkSession.createDataFrame(
        list(zip(fitted.counter.vocabulary, fitted.model.theta.toArray().T.tolist())), "term string, likelihoods array<double>")
    weight = F.round(F.count(F.lit(1)) * F.first(F.get("likelihoods", F.col("_first")) - F.get("likelihoods", F.col("_second"))), 9)
    weighed = (scored.select("_row", "_first", "_second", F.explode(tokens).alias("term"))
               .join(F.broadcast(likelihoods), "term").groupBy("_row", "term").agg(weight.alias("weight")).where("weight > 0"))
    top = weighed.groupBy("_row").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("order"), "term"))),
                                              1, terms).alias("top"))
    return (scored.join(top, "_row").select(*rows.columns, "_first", "_second", F.posexplode("top").alias("position", "item"))
            .select(*rows.columns, decode(F.col("_first"), fitted.labels).alias("predicted_label"),
                    decode(F.col("_second"), fitted.labels).alias("runner_up"), (F.col("position") + 1).alias("position"),
                    "item.term", (-F.col("item.order")).alias("weight")))


def _fold_model(counts: pd.DataFrame, sizes: pd.Series, vocabulary: dict[str, int], smoothing: float,
                spark: SparkSession, **outputs) -> NaiveBayesModel:
    """Fit naive Bayes on one row per class: its mean counts, weighted by its number of rows."""
    means = []
    for place, (label, size) in enumerate(sizes.items()):
        own = counts[counts["label"] == label]
        terms = own["term"].map(vocabulary)
        means.append((float(place), float(size), Vectors.sparse(
            max(len(vocabulary), 1), dict(zip(terms.tolist(), (own["count"] / size).tolist())))))
    rows = spark.createDataFrame(means, ["label", "weight", "counts"])
    return NaiveBayes(featuresCol="counts", labelCol="label", weightCol="weight", smoothing=smoothing,
                      modelType="multinomial", **outputs).fit(rows)


def cross_validate(rows: DataFrame, tokens: str, label: str, fold: str, folds: int, grid: Sequence[float],
                   vocab_size: int = 4000) -> list[list[float]]:
    """Accuracy on each fold, for each smoothing, of the model fitted on the other folds.

    The corpus is counted once, by fold, class and term.  The counts for a fold's
    model are those of all folds less its own.  Only terms that may be in a fold's
    vocabulary reach the driver: for each class at most ``vocab_size`` for each fold.
    """
    spark = rows.sparkSession
    counted = store(rows.select(F.col(fold).alias("fold"), F.col(label).alias("label"), F.explode(tokens).alias("term"))
                    .groupBy("fold", "label", "term").agg(F.count(F.lit(1)).alias("count")))
    sizes = rows.groupBy(F.col(fold).alias("fold"), F.col(label).alias("label")).count().toPandas()
    accuracies: list[list[float]] = [[] for _ in grid]
    for held in range(folds):
        others = counted.where(F.col("fold") != held)
        top = (others.groupBy("term").agg(F.sum("count").alias("total"))
               .orderBy(F.desc("total"), "term").limit(vocab_size))
        vocabulary = {row.term: i for i, row in enumerate(top.orderBy(F.desc("total"), "term").collect())}
        words = spark.createDataFrame([(term,) for term in vocabulary], "term string")
        counts = (others.join(F.broadcast(words), "term").groupBy("label", "term")
                  .agg(F.sum("count").alias("count")).toPandas())
        own = sizes[sizes["fold"] != held].groupby("label")["count"].sum().reset_index()
        own = own.sort_values(["count", "label"], ascending=[False, True]).set_index("label")["count"]
        counter = CountVectorizerModel.from_vocabulary(list(vocabulary) or [""], inputCol=tokens, outputCol="counts")
        scored = counter.transform(rows.where(F.col(fold) == held).select(tokens, label))
        right = []
        for place, smoothing in enumerate(grid):
            outputs = {f"{kind}Col": f"{kind}_{place}" for kind in ("prediction", "probability", "rawPrediction")}
            scored = _fold_model(counts, own, vocabulary, smoothing, spark, **outputs).transform(scored)
            right.append(F.avg((decode(F.col(f"prediction_{place}"), own.index.tolist()) == F.col(label)).cast("double")))
        for row, accuracy in zip(accuracies, scored.agg(*right).first()):
            row.append(float(accuracy))
    discard(counted)
    return accuracies


def decode_index(value: Column, labels: list) -> Column:
    """0-based index of ``value`` in ``labels`` as a double (null when absent)."""
    place = F.array_position(F.array(*[F.lit(name) for name in labels]), value)
    return F.when(place > 0, (place - 1).cast("double"))
