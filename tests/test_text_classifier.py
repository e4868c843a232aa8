"""Classifying any table: nothing is learnt from test rows, and fitted models outlive their session.

All texts are made up.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cepage.functions.keys import split_side
from cepage.operators import bayes, models
from cepage.session import store

SCHEMA = "text long, body string, `a.b` string, label string, size int"
WORDS = {"red": "oak cherry tannin plum leather", "white": "lemon apple flint pear honey", "rosé": "melon berry rose cream peach"}


def made_up(count=240, seed=3):
    chance = random.Random(seed)
    rows = []
    for key in range(count):
        label = chance.choice(list(WORDS))
        words = chance.choices(WORDS[label].split() + ["wine", "glass", "bottle"], k=8)
        rows.append((key, " ".join(words), chance.choice("xyz"), label, chance.randint(1, 9)))
    return rows


@pytest.fixture(scope="module")
def test_keys(spark):
    return {row.id for row in spark.range(240).where(split_side(F.col("id")) == "test").collect()}


def test_many_labels_are_looked_up(spark):
    labels = [f"label {n}" for n in range(5000)]
    rows = spark.createDataFrame([("label 4999",), ("label 0",), ("other",), (None,)], "label string")
    found = rows.select(bayes.decode_index(F.col("label"), labels).alias("place")).collect()
    assert [row.place for row in found] == [4999.0, 0.0, None, None]
