"""Operators on small hand-checked inputs, and invariants against brute force."""

import math
import random

import pandas as pd
import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cepage.functions import text as textfn
from cepage.functions.keys import split_bucket
from cepage.functions.porter2 import stem
from cepage.functions.positions import with_global_position
from cepage.functions.stopwords import DEFAULT_ENGLISH_STOP_WORDS
from cepage.operators import bayes, classes, features, rows, text


STEMS = {
    "cherries": "cherri", "tannins": "tannin", "acidity": "acid", "hopping": "hop", "hoping": "hope",
    "ties": "tie", "cries": "cri", "consignment": "consign", "generously": "generous", "skies": "sky",
    "dying": "die", "news": "news", "as": "as",
}


def test_porter2_examples():
    assert {w: stem(w) for w in STEMS} == STEMS


def test_stop_words_equal_spark_default(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert tuple(StopWordsRemover.loadDefaultStopWords("english")) == DEFAULT_ENGLISH_STOP_WORDS


def test_tokenize_modes(spark):
    df = spark.createDataFrame([(" A  b  ",), ("",), ("   ",), ("a\tb\nc",), (None,)], "t string")
    got = df.select(textfn.tokenize(F.col("t"), keep_empty=True).alias("k"),
                    textfn.tokenize(F.col("t")).alias("d")).collect()
    assert [r["k"] for r in got] == [["", "a", "", "b"], [""], [], ["a", "b", "c"], None]
    assert [r["d"] for r in got] == [["a", "b"], [], [], ["a", "b", "c"], None]


def test_stem_udf_keeps_nulls_and_lengths(spark):
    df = spark.createDataFrame([(["cherries", "tannins"],), ([],), (None,)], "f array<string>")
    got = [r["stemmed"] for r in text.stem_tokens(df, "f").collect()]
    assert got == [["cherri", "tannin"], [], None]


def test_split_buckets(spark):
    df = spark.range(4).select(split_bucket(F.col("id")).alias("b"))
    assert [r["b"] for r in df.collect()] == [58, 49, 99, 27]


def test_points_parsing(spark):
    # Made-up raw points text, as a loader might land it.
    raw = [(" 91 ",), ("",), ("NR",), ("88.0",), ("99999999999",), ("+5",), (None,), ("-3",)]
    df = spark.createDataFrame(raw, "points string")
    assert [r[0] for r in df.select(rows.parse_int_text(F.col("points"))).collect()] == \
        [91, None, None, None, None, 5, None, -3]


def test_preparation_golden(spark):
    # Made-up reviews: punctuation, an apostrophe, an accent, a null price and a null label.
    data = [
        (1, "A", "Ripe, black-cherry fruit.", "US", "90", 15.0, None),
        (2, "A", "Don't wait", "US", "88", None, "m"),
        (3, "A", "Rosé 2019!", "FR", "87", 20.0, "m"),
        (4, "B", "crisp", "FR", "85", 9.0, "m"),
        (5, "B", "dry", "IT", "86", 11.0, "m"),
        (6, None, "oaky", "US", "84", 12.0, "m"),
    ]
    df = spark.createDataFrame(data, "id long, label string, text string, category string, points string, "
                                     "price double, maker string")
    freq = {r["id"]: r["frequency"] for r in classes.class_frequency(df, "label").collect()}
    assert freq == {1: 3, 2: 3, 3: 3, 4: 2, 5: 2, 6: 0}
    kept = classes.keep_frequent_classes(df, "label", threshold=2)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 3]
    complete = rows.drop_nulls(rows.drop_columns(kept, ["maker", "frequency"]))
    toks = {r["id"]: r["t"] for r in complete.select("id", textfn.clean_tokens(F.col("text")).alias("t")).collect()}
    assert toks == {1: ["ripe", "blackcherry", "fruit"], 3: ["ros", "2019"]}


def test_hashing_buckets(spark):
    df = spark.createDataFrame([(["a", "cherri", "tannin"],)], "t array<string>")
    vec = features.hashing_tf("t", "h", 4000).transform(df)
    parts = vec.select(features.sparse_parts(F.col("h")).alias("p")).collect()[0]["p"]
    assert sorted(parts["indices"]) == sorted([2467, 3230, 1567])


def test_term_idf(spark):
    df = spark.createDataFrame([(["a", "b"],), (["a"],), (["a"],)], "t array<string>")
    vocab = features.build_vocabulary(df, "t", 10)
    idf = {r["term"]: round(r["idf"], 6) for r in features.term_idf(df, "t", vocab).collect()}
    assert idf == {"a": 0.0, "b": 0.693147}


def test_vocabulary_ties_by_term(spark):
    df = spark.createDataFrame([(["c", "b", "b", "a", "a", "d"],)], "t array<string>")
    vocab = features.build_vocabulary(df, "t", 3).orderBy("term_index").collect()
    assert [r["term"] for r in vocab] == ["a", "b", "c"]


@pytest.fixture(scope="module")
def three_rows(spark):
    return spark.createDataFrame([(Vectors.dense([10.0, 1.0, 5.0]),), (Vectors.dense([12.0, 2.0, 5.0]),),
                                  (Vectors.dense([14.0, -4.0, 5.0]),)], ["v"])


def test_pca_uncentred(three_rows):
    model = features.pca(three_rows, "v", "p", k=1)
    got = [r[0][0] for r in model.transform(three_rows).select(features.to_array("p")).collect()]
    sign = 1 if got[0] > 0 else -1
    assert [round(sign * x, 4) for x in got] == [3.9455, 4.0337, 10.2545]


def test_vector_indexer_and_scaler(spark, three_rows):
    ix = features.vector_indexer(three_rows, "v", "ix", 20)
    slot1 = [r[0][1] for r in ix.transform(three_rows).select(features.to_array("ix")).collect()]
    assert slot1 == [1.0, 2.0, 0.0]
    scaler = features.min_max_scaler(three_rows, "v", "s")
    probe = spark.createDataFrame([(Vectors.dense([8.0, 9.0, 5.0]),)], ["v"])
    got = scaler.transform(probe).select(features.to_array("s")).collect()[0][0]
    assert [round(x, 6) for x in got] == [-0.5, 2.166667, 0.5]


def test_naive_bayes_parameters(spark):
    df = spark.createDataFrame([("c0", ["x"]), ("c1", ["y"]), ("c1", ["x", "y", "y"])], "label string, t array<string>")
    vocab = features.build_vocabulary(df, "t", 10)
    params = {(r["label"], r["term"]): (round(math.exp(r["log_prior"]), 6), round(math.exp(r["log_likelihood"]), 6))
              for r in bayes.parameters(df, "t", "label", vocab).collect()}
    assert params[("c0", "x")] == (0.4, round(2 / 3, 6))
    assert params[("c0", "y")] == (0.4, round(1 / 3, 6))
    assert params[("c1", "x")] == (0.6, round(1 / 3, 6))
    assert params[("c1", "y")] == (0.6, round(2 / 3, 6))


def test_global_position_matches_sort(spark):
    rnd = random.Random(7)
    data = [(rnd.randint(0, 5), rnd.randint(0, 1000)) for _ in range(2000)]
    df = spark.createDataFrame(data, "g int, v int").repartition(7)
    got = with_global_position(df, [F.col("g").desc(), F.col("v").asc()], num_partitions=5).toPandas()
    got = got.sort_values("position")
    assert list(got["position"]) == list(range(1, len(data) + 1))
    expected = sorted(data, key=lambda r: (-r[0], r[1]))
    assert list(zip(got["g"], got["v"])) == expected


def test_stemming_runs_as_arrow_batches(spark):
    df = spark.createDataFrame([("Cherries and tannins",)], "t string")
    plan = text.prepare_text(df, "t")._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("sparse", [True, False])
def test_principal_axes_are_those_of_the_covariance(spark, sparse):
    chance = np.random.default_rng(5)
    table = chance.normal(size=(300, 40)) * (chance.random((300, 40)) < (0.05 if sparse else 1))
    table[:, 7] = 0
    rows = [(Vectors.sparse(40, np.flatnonzero(row).tolist(), row[row != 0].tolist()) if sparse else Vectors.dense(row),)
            for row in table]
    values, axes = features.principal_axes(spark.createDataFrame(rows, ["v"]).repartition(3), "v", 25)
    assert axes.shape == (40, 25)  # no more than was asked for reaches the driver
    covariance = np.cov(table.T)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1])
    assert np.allclose(covariance @ axes, axes * values[:25]) and np.allclose(axes.T @ axes, np.eye(25))
