"""Naming the variety of landed reviews: a saved model, and each record once whatever the runs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cepage.plans import models
from cepage.sources import read_table
from cepage.streaming import labels

THRESHOLD = 20


def test_each_landed_review_is_labelled_once(spark, sf0001, tmp_path):
    reviews = read_table(spark, sf0001, "wine_reviews")
    # Some varieties are taken away, so that there is more to label.
    hidden = F.crc32(F.col("review_id").cast("string")) % 5 == 0
    reviews = reviews.withColumn("variety", F.when(~hidden, F.col("variety")))
    later = F.col("review_id") % 2 == 0
    table, path = str(tmp_path / "wine_reviews.parquet"), str(tmp_path / "labelled")
    reviews.where(~later).write.parquet(table)
    first = labels.label_incoming_reviews(spark, str(tmp_path), path, THRESHOLD).collect()
    again = labels.label_incoming_reviews(spark, str(tmp_path), path, THRESHOLD).collect()
    assert sorted(again) == sorted(first) and first
    reviews.where(later).write.mode("append").parquet(table)
    found = labels.label_incoming_reviews(spark, str(tmp_path), path, THRESHOLD).collect()
    wanted = models.reviews_by_role(reviews.where("variety is null"), labelled=False).select("review_id", "loaded_at")
    assert Counter((row.review_id, row.loaded_at) for row in found) == Counter(map(tuple, wanted.collect()))
    assert len(found) > len(first)
    for row in found:
        assert sum(row.probability) == pytest.approx(1) and min(row.probability) >= 0


def test_further_categories(spark, sf0001):
    plain = models.taster_feature_classifier(spark, sf0001, THRESHOLD, []).collect()
    usual = models.train_variety_classifier(spark, sf0001, THRESHOLD).collect()
    assert Counter((row.review_id, row.variety) for row in plain) == Counter((row.review_id, row.variety) for row in usual)
    tasted = models.taster_feature_classifier(spark, sf0001, THRESHOLD).collect()
    assert 0 < len(tasted) < len(plain)
    answers = {row.review_id: row.predicted_variety for row in usual}
    assert sum(answers[row.review_id] == row.predicted_variety for row in plain) >= 0.95 * len(plain)
