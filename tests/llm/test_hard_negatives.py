"""Hard negatives against scores of all pairs.  All vectors are made up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cepage.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


def mined_by_hand(rows):
    held = [(key, [math.floor(256 * x) for x in vector], label) for key, vector, label, _ in rows
            if None not in (key, label) and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    for anchor, own, own_label in held:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, vector)), key, label) for key, vector, label in held if key != anchor)
        for score, positive, _ in [row for row in scored if row[2] == own_label][:5]:
            near = [row for row in scored if row[2] != own_label and -80 * score <= -100 * row[0] <= -100 * score]
            for rank, (other_score, negative, _) in enumerate(near[:5], 1):
                yield anchor, positive, rank, negative, -score, -other_score


@pytest.mark.parametrize("anchors", [hard_negatives.BLOCK_ANCHORS, 7])
def test_negatives_match_all_pairs(spark, monkeypatch, anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    chance = random.Random(6)
    centres = [[chance.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for key in range(400):
        centre = chance.choice(centres)
        # Multiples of 1/8 have exact scores that often tie.
        rows.append((key, [round(8 * (x + chance.gauss(0, 0.2))) / 8 for x in centre], chance.randint(0, 3), "x"))
    rows += [(1000, None, 1, ""), (1010, [0.5, None], 1, ""), (1020, [float("nan")] * 8, 1, ""), (1030, [float("inf")], 1, ""),
             (1040, [1.0] * 8, None, ""), (None, [1.0] * 8, 1, ""), (1050, [], 2, ""), (1060, [1.0, 2.0], 3, ""),
             (1070, [1.0] * 12, 2, "")]
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(mined_by_hand(rows))


def test_repeated_and_missing_rows(spark):
    rows = [(0, [1.0, 1.0], 1, ""), (0, [1.0, 1.0], 1, ""), (1, [1.0, 1.0], 1, ""), (1, [1.0, 1.0], 1, ""), (2, [1.0, 0.9], 2, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_negatives(docs, F.col("vec_id") == 0).collect()
    assert [(row.anchor_id, row.positive_id, row.rank, row.negative_id) for row in found] == [(0, 1, 1, 2)]
    assert hard_negatives.mine_negatives(docs.limit(0), F.col("vec_id") == 0).count() == 0
