"""Removal of passages that an earlier document has, against brute force.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cepage.llm import window_sketch
from cepage.llm.textarrays import text_blocks

SCHEMA = "doc_id long, text string"


def removed_by_hand(rows):
    size = window_sketch.WINDOW_WORDS
    words = [(key, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, text in rows]
    first = {}
    for key, own in words:
        for i in range(len(own) - size + 1):
            if key is not None:
                window = tuple(own[i:i + size])
                first[window] = min(key, first.get(window, key))
    for key, own in words:
        gone = set()
        for i in range(len(own) - size + 1):
            held = first.get(tuple(own[i:i + size]))
            if held is not None and (key is None or held < key):
                gone.update(range(i, i + size))
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        yield key, len(own), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()


def odd_rows(seed):
    chance = random.Random(seed)
    passages = [[chance.choice("abcdé漢") + str(chance.randint(0, 30)) for _ in range(chance.randint(12, 40))]
                for _ in range(12)] + [["same"] * 30]
    rows = []
    for number in range(150):
        words = []
        for _ in range(chance.randint(0, 5)):
            words += chance.choice(passages)[chance.randint(0, 3):] if chance.random() < 0.6 else [str(chance.random())]
        gaps = chance.choices([" ", "  ", "\n", "\t ", "\x0b"], k=len(words))
        rows.append((number * 7 % 150, "".join(word + gap for word, gap in zip(words, gaps))))
    text = " ".join(passages[0])
    return rows + [(900, None), (901, ""), (902, text), (902, text), (902, text + " more"), (None, text), (None, "alone " * 20),
                   (903, "few words"), (904, "long " * 3000)]


@pytest.mark.parametrize("broadcast", [0, window_sketch.BROADCAST_RUNS])
@pytest.mark.parametrize("full", [False, True])
def test_later_copies_match_brute_force(spark, monkeypatch, broadcast, full):
    monkeypatch.setattr(window_sketch, "BROADCAST_RUNS", broadcast)
    if full:  # every window seems to repeat
        bits = np.full(1 << (window_sketch.CELL_BITS - 3), 255, np.uint8)
        monkeypatch.setattr(window_sketch, "repeated_cells", lambda docs, text, earlier: bits)
    rows = odd_rows(4)
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA + ", first string").repartition(5)
    found = [tuple(row) for row in window_sketch.remove_later_copies(docs).collect()]
    assert sorted(found, key=repr) == sorted(removed_by_hand(rows), key=repr)


def test_nothing_in_gives_nothing_out(spark):
    assert window_sketch.remove_later_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_cells_survive_packing():
    counted = np.array([0, 0, 0, 254, 255, 256, 65535, 65536, 65536 + 510, 1 << 28, (1 << 29) - 1], np.uint32)
    packed = window_sketch.pack_cells(counted)
    cells = [number * 65536 + cell for number, data in zip(*(column.to_pylist() for column in packed.columns))
             for cell in window_sketch.unpack_cells(np.frombuffer(data, np.uint8)).tolist()]
    assert cells == counted[1:].tolist()


def test_more_windows_than_cells_leave_few_to_group(monkeypatch):
    monkeypatch.setattr(window_sketch, "CELL_BITS", 17)
    texts = [" ".join(str(number) for number in range(start, start + 1000)) for start in range(0, 300_000, 1000)]
    batch = pa.record_batch([pa.array([*texts, texts[0]])], names=["text"])
    sketches = []
    for number in range(window_sketch.ANCHOR_SKETCHES + 1):
        counted = np.zeros(1 << (17 - (number > 0) - 3), np.uint8)
        for part in window_sketch._merge_sketches(window_sketch._sketch_partition([batch], sketches)):
            for place, held in zip(*(column.to_pylist() for column in part.columns)):
                counted[place << 13:(place + 1) << 13] = np.frombuffer(held, np.uint8)
        sketches.append(counted)
    (found,) = window_sketch.passages(next(text_blocks(batch.column(0), 1 << 30)), sketches)
    sizes = [sum(len(run["windows"]) for run in runs) for runs in found.to_pylist()]
    assert sizes[0] == sizes[-1] == 988
    assert sum(sizes[1:-1]) < 0.2 * 988 * len(texts)
