"""Ranked search against a score for every document.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cepage.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return Counter(re.findall(TERM, lowered))


def ranked_by_hand(docs, items, results):
    held = [(key, terms_of(text)) for key, text in docs]
    held = [(key, terms, sum(terms.values())) for key, terms in held if terms]
    total, words = len(held), sum(size for _, _, size in held)
    frequency = Counter(term for _, terms, _ in held for term in terms)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms_of(text))
    for item, terms in asked.items():
        scored = []
        for key, own, size in held:
            m = 100 - 50 + 50 * size * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[term] + 1)))
                        * (10**9 * own[term] // (1000 * own[term] + 20 * m)) for term in terms if term in own)
            if score > 0:
                scored.append((-score, math.inf if key is None else key))
        for rank, (score, key) in enumerate(sorted(scored)[:results], 1):
            yield item, rank, None if key == math.inf else key, -score


@pytest.mark.parametrize("query_bytes", [ranked_search.QUERY_BYTES, 300])
def test_search_matches_scoring_everything(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    chance = random.Random(8)
    words = [chance.choice(["Ab", "é", "漢字", "x9", "q"]) + str(n) for n in range(120)]
    shares = [1 / (n + 1) for n in range(120)]

    def text(size):
        return chance.choice([" ", ", ", "_"]).join(chance.choices(words, shares, k=size))

    docs = [(n, text(chance.randint(0, 60))) for n in range(500)]
    docs += [(600, docs[3][1]), (601, docs[3][1]), (602, None), (603, ""), (604, " ,\n"), (None, docs[4][1]), (605, "ab0 " * 900)]
    items = [(n, text(chance.randint(1, 25))) for n in range(25)]
    items += [(30, None), (31, ""), (32, "unheard"), (33, "ab0"), (33, "é1"), (None, "AB0 x9")]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                 spark.createDataFrame(items, "item_id long, text string"), results=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(ranked_by_hand(docs, items, 10), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert ranked_search.search(docs, items).count() == 1


def test_candidates_hold_the_best():
    chance = np.random.default_rng(2)
    for _ in range(300):
        lists = []
        for size in chance.integers(1, 400, chance.integers(1, 12)):
            docs = np.sort(chance.choice(400, size, replace=False))
            lists.append((docs, chance.integers(1, 2000 // size + 2, size)))
        totals = np.zeros(400, np.int64)
        for docs, scores in lists:
            totals[docs] += scores
        found, scores = ranked_search.best_candidates(lists, 400, 5, 1)
        assert (totals[found] == scores).all()
        lowest = max(np.sort(totals)[-5], 1)
        assert set(np.flatnonzero(totals >= lowest)) <= set(found)
