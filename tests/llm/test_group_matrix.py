"""Bundles of tokens and the groups they open; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cepage.llm import jaccard_join
from cepage.llm.group_matrix import bundle_keys, least_shared
from tests.llm.test_text_operators import SCHEMA, components_by_hand, rows_of


def meet(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether two sets find enough common keys if each looks up only as many as it has to, in a fixed order."""
    heads = []
    for tokens in (one, two):
        looked_up = {}
        for way, (_, spare, common, counts, keys) in enumerate(bundle_keys(np.sort(tokens), np.array([len(tokens)]))):
            if len(spare):
                assert counts[0] == len(keys)
                looked_up[way] = set(np.sort(keys)[:spare[0] + common[0]].tolist()), common[0]
        heads.append(looked_up)
    return any(len(keys & other) >= common for keys, common in heads[0].values() for other, _ in heads[1].values())


def test_partners_always_have_a_looked_up_key_in_common():
    chance = np.random.default_rng(3)
    for _ in range(3000):
        size = int(chance.integers(1, 60)) if chance.random() < 0.8 else int(chance.integers(60, 900))
        tokens = chance.integers(0, 2**64, 3 * size + 3, dtype=np.uint64)
        # The most different partner that a set of this size can have, at a random size.
        other = int(chance.integers(least_shared(size), 100 * size // 80 + 1))
        shared = -(-80 * (size + other) // 180)
        if shared <= min(size, other):
            assert meet(tokens[:size], np.concatenate([tokens[:shared], tokens[size:size + other - shared]]))


@pytest.mark.parametrize("group_tokens", [300, jaccard_join.GROUP_TOKENS])
def test_links_between_groups_match_brute_force(spark, monkeypatch, group_tokens):
    """Without groups to begin with, every link leads from one group to another."""
    monkeypatch.setattr(jaccard_join, "GROUP_TOKENS", group_tokens)
    monkeypatch.setattr(jaccard_join, "_lead_groups",
                        lambda nodes: spark.createDataFrame([], "node long, group long, members long"))
    chance = random.Random(11)
    passages = [[f"{name}{i}" for i in range(chance.randint(3, 30))] for name in "abcdefghijkl"]
    texts = ["a b c d", "a b c d", "a b c d e f g h", "a b c d e f g h i"]
    for _ in range(150):
        words = [word for passage in chance.sample(passages, chance.randint(1, 6)) for word in passage]
        texts += [" ".join(words), " ".join(words[chance.randint(0, 4):] + chance.choices("xyz", k=chance.randint(0, 4)))]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == components_by_hand(texts)
