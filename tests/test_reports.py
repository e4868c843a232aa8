"""Reports against values worked out by hand.  All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cepage.functions.keys import fold_of
from cepage.operators import bayes, classes, features, rows, text
from cepage.plans import reviews, scores
from tests.oracle import assert_matches_sql


def test_class_threshold_report(spark):
    sizes = {"a": 5, "b": 3, "c": 3, "d": 1, None: 3}
    table = spark.createDataFrame([(name, 1.0 if n else float("nan"), None) for name, size in sizes.items()
                                   for n in range(size)], "variety string, price double, title string")
    found = classes.threshold_report(table, "variety", ["title"]).orderBy(F.desc("class_size")).collect()
    assert [tuple(row) for row in found] == [(5, 1, 5, 5 / 15, 4), (3, 3, 11, 11 / 15, 8), (1, 4, 12, 12 / 15, 8)]


def test_missing_value_report(spark):
    table = spark.createDataFrame([(None, 1.0, "x"), (None, 1.0, " "), (None, 2.0, ""), ("v", float("nan"), "y")],
                                  "a string, b double, c string")
    assert [tuple(row) for row in rows.missing_value_report(table).collect()] == [
        (1, "a", 3, 0.75, 0, 0), (2, "b", 1, 0.25, 0, 3), (3, "c", 0, 0.0, 2, 4)]
    assert [row.complete_rows for row in rows.missing_value_report(table.limit(0)).collect()] == [0, 0, 0]


def test_term_lift(spark):
    table = spark.createDataFrame([("A", ["oak", "oak"])] * 3 + [("A", [])] + [("B", ["oak"])] * 2 + [("B", ["fig"])] * 4,
                                  "variety string, stems array<string>")
    found = {(row.variety, row.term): row for row in features.term_lift(table, "variety", "stems").collect()}
    assert set(found) == {("A", "oak"), ("B", "oak"), ("B", "fig")}
    assert found["A", "oak"].lift == pytest.approx(1.5) and found["B", "oak"].lift == pytest.approx(2 / 3)
    assert found["A", "oak"].reviews == 3 and found["A", "oak"].overall_share == 0.5


def test_binned_areas_are_near_exact_ones(spark, sf001):
    exact = {(row.model, row.class_index): row.auc for row in scores.roc_auc(spark, sf001).collect()}
    for row in scores.binned_roc_auc(spark, sf001).collect():
        assert row.auc == pytest.approx(exact[row.model, row.class_index], rel=0.01)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job", ["confidence_calibration", "review_predictions", "compare_model_pairs",
                                 "class_threshold_report"])
def test_jobs_match_their_sql(spark, request, folder, job):
    plans = scores if hasattr(scores, job) else reviews
    source = request.getfixturevalue(folder)
    assert_matches_sql(getattr(plans, job)(spark, source), getattr(plans, f"{job.upper()}_SQL"), source)


def test_curves_by_split_hold_the_test_curves(spark, sf0001):
    both = scores.roc_curve_by_split(spark, sf0001)
    test = both.where("split = 'test'").select("model", "class_index", "point", "threshold", "fpr", "tpr")
    assert sorted(map(repr, test.collect())) == sorted(map(repr, scores.roc_curve(spark, sf0001).collect()))
    assert {row.split for row in both.select("split").distinct().collect()} == {"train", "test"}


def test_cross_validation_equals_separate_fits(spark):
    table = spark.createDataFrame([(n, "xyz"[n % 3], [f"w{n * 7 % 11}", "abc"[n % 3], "abc"[n * n % 3]]) for n in range(150)],
                                  "id long, label string, stems array<string>").withColumn("fold", fold_of(F.col("id"), 3))
    grid = (0.5, 2.0)
    found = bayes.cross_validate(table, "stems", "label", "fold", 3, grid, 8)
    for smoothing, accuracies in zip(grid, found):
        for fold, accuracy in enumerate(accuracies):
            scored = bayes.fit_and_score(table.where(F.col("fold") != fold), table.where(F.col("fold") == fold), "stems",
                                         "label", 8, smoothing)
            assert accuracy == pytest.approx(scored.agg(F.avg((F.col("predicted_label") == F.col("label")).cast("double"))).first()[0])


@pytest.mark.parametrize("in_plan", [0, 10])
def test_listed_words_go(spark, in_plan):
    table = spark.createDataFrame([(1, ["Oak", "fig", "oak", "rosé", "fig"]), (2, ["oak"]), (3, []), (4, None)],
                                  "id long, words array<string>")
    listed = text.curated_stop_words(spark.createDataFrame([(" OAK\t",), ("oak",), ("ROSÉ",), (" ",), (None,)], "word string"))
    found = {row.id: row.words for row in text.remove_listed_words(table, "words", listed, in_plan).collect()}
    assert found == {1: ["fig", "fig"], 2: [], 3: [], 4: None}
