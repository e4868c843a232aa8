"""Jobs over the order in which reviews land, and explanations of answers."""

from __future__ import annotations

import math

import pytest

from cepage.operators import bayes
from cepage.plans import models, scores
from cepage.sources import read_table
from cepage.streaming import current
from tests.oracle import assert_matches_sql

LOG = "id long, at long, value string"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_current_reviews_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(current.refresh_review_table(spark, source), current.REFRESH_REVIEW_TABLE_SQL, source)


def test_current_rows_do_not_depend_on_the_runs(spark, tmp_path):
    log, path = str(tmp_path / "log"), str(tmp_path / "table")
    landings = [[(7, 1, "88"), (8, 5, "x")], [(7, 2, "89"), (8, 6, None), (9, 1, "new")], [(7, 1, "88"), (8, 5, "x")]]
    for rows in landings:
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(log)
        for _ in range(2):
            found = current.refresh_table(spark.readStream.schema(LOG).parquet(log), "id", "at", path)
    assert sorted(map(tuple, found.collect())) == [(7, 2, "89"), (8, 6, None), (9, 1, "new")]


def test_words_explain_the_answer(spark):
    train = spark.createDataFrame([("A", ["oak", "oak", "fig"]), ("A", ["oak"]), ("B", ["fig", "lime"]), ("C", ["sea"])],
                                  "label string, words array<string>")
    fitted = bayes.fit(train, "words", "label")
    rows = spark.createDataFrame([(1, ["oak", "oak", "lime"]), (1, ["oak", "oak", "lime"]), (2, ["unknown"]), (3, None)],
                                 "id long, words array<string>")
    found = bayes.explain(fitted, rows, "words").collect()
    assert [(row.id, row.predicted_label, row.runner_up, row.position, row.term) for row in found] == [(1, "A", "B", 1, "oak")] * 2
    # Of A's four words three are oak, of B's two none; smoothing adds one for each of four terms.
    assert found[0].weight == pytest.approx(2 * (math.log(4 / 8) - math.log(1 / 6)), abs=1e-9)


def test_copied_text_splits_the_test_rows(spark, sf001):
    found = scores.accuracy_on_copied_text(spark, sf001).collect()
    for row in scores.accuracy_by_model(spark, sf001).where("split = 'test'").collect():
        own = [part for part in found if part.model == row.model]
        assert sum(part.n for part in own) == row.n
        assert sum(part.n * part.accuracy for part in own) / row.n == pytest.approx(row.accuracy)


def test_backtest_learns_from_the_past(spark, sf001, monkeypatch):
    prepared, prepare = [], models.reviews_by_role
    monkeypatch.setattr(models, "reviews_by_role", lambda *given: prepared.append(1) or prepare(*given))
    found = models.backtest_variety_classifier(spark, sf001).collect()
    assert len(prepared) == 1
    landed = read_table(spark, sf001, "wine_reviews")
    assert found == sorted(found) and found
    for row in found:
        assert row.n_train <= landed.where(landed.loaded_at < row.period_start).count()
    asked = sum(row.n_test for row in found)
    assert sum(row.accuracy * row.n_test for row in found) > sum(row.baseline * row.n_test for row in found) and asked
