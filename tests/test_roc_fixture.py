"""ROC family, metrics and ensemble on small hand-checked score tables."""

import pytest
from pyspark.sql import functions as F

from cepage.operators import ensemble, metrics
from cepage.plans import scores

# Six made-up scored rows: true label, class probabilities, prediction.
ROWS = [
    (1, 0.0, [0.7, 0.2, 0.1], 0.0),
    (2, 0.0, [0.5, 0.3, 0.2], 0.0),
    (3, 0.0, [0.3, 0.6, 0.1], 1.0),
    (4, 1.0, [0.2, 0.5, 0.3], 1.0),
    (5, 1.0, [0.5, 0.3, 0.2], 0.0),
    (6, 2.0, [0.1, 0.5, 0.4], 1.0),
]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(ROWS, "id long, label double, probability array<double>, prediction double")
    return df.withColumn("model", F.lit("m"))


def test_weighted_metrics(scored):
    report = metrics.classification_report(scored, ["model"]).collect()[0]
    assert round(report["accuracy"], 6) == 0.5
    assert round(report["weighted_precision"], 6) == 0.444444
    assert round(report["weighted_recall"], 6) == 0.5
    assert round(report["weighted_f1"], 6) == 0.466667
    conf = {(r["true_index"], r["predicted_index"]): r["count"]
            for r in metrics.confusion_matrix(scored, ["model"]).collect()}
    assert conf == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1, (2, 1): 1}


def test_ensemble_picks_most_confident(spark):
    # Made-up member scores for two rows; the second row ties 0.8 against 0.8.
    rows = [
        (1, "a", 1, [0.6, 0.4], 0.0), (1, "b", 2, [0.1, 0.9], 1.0), (1, "c", 3, [0.7, 0.3], 0.0),
        (2, "a", 4, [0.8, 0.2], 0.0), (2, "b", 5, [0.2, 0.8], 1.0), (2, "c", 6, [0.5, 0.5], 0.0),
    ]
    df = spark.createDataFrame(rows, "rid long, model string, sid long, probability array<double>, prediction double")
    got = {r["rid"]: (r["model"], r["prediction"])
           for r in ensemble.max_confidence(df, "rid", "model", ["a", "b", "c"], tie_key="sid",
                                            carry=["prediction"]).collect()}
    assert got == {1: ("b", 1.0), 2: ("a", 0.0)}
