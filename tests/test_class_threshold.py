"""The class threshold is a plain row count, and streams count every record."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cepage.operators import classes
from cepage.plans import models


def test_other_classes_do_not_remove_a_class(spark):
    small = spark.range(5).select(F.lit("a").alias("label"))
    grown = small.unionByName(spark.range(1000).select(F.lit("b").alias("label")))
    for table in (small, grown):
        assert "a" in {r.label for r in classes.distinct_classes(table, "label", 4).collect()}


def test_classic_threshold_keeps_six_varieties(spark, sf01):
    reviews = spark.read.parquet(f"{sf01}/wine_reviews.parquet")
    assert classes.distinct_classes(reviews, "variety", 3000).count() == 6


def test_filter_does_not_shuffle_rows(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/wine_reviews.parquet")
    plan = classes.keep_frequent_classes(reviews, "variety")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_no_frequent_class_is_explained(spark, sf0001):
    with pytest.raises(ValueError, match="lower threshold"):
        models.model_input(spark, sf0001, threshold=10**9)
