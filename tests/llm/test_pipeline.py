"""The corpus pipeline from start to end.  All texts are made up, the credential too."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def made_up(chance, words=80):
    return " ".join("".join(chance.choices("aeioulnrst", k=chance.randint(2, 8))) for _ in range(words))


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_all_stages_take_effect(spark, tmp_path):
    chance = random.Random(9)
    clean = [made_up(chance) for _ in range(120)]
    toxic = [made_up(chance, 10).replace(" ", " blarghface ") for _ in range(60)]
    question = made_up(chance, 12)
    docs = [(n, text, "x") for n, text in enumerate(clean + toxic)]
    docs += [(200, clean[0] + " again", "x"), (201, f"{clean[1][::-1]} {question}", "x"), (202, f"{clean[2][::-1]} password=abcdef123", "x"),
             (203, None, "x"), (204, "", None), (None, clean[3][::-1], "x")]
    folder = str(tmp_path)
    # Columns may have any name, also those that the stages use for their own.
    write(spark, folder, "documents", docs, "doc_id long, text string, _text string")
    write(spark, folder, "labels", [(n, int(n >= 120)) for n in range(180)], "doc_id long, toxic int")
    write(spark, folder, "benchmark", [(1, question)], "item_id long, text string")
    kept = {row.doc_id: bytes(row.decoded).decode() for row in corpus_pipeline.run(spark, folder).collect()}
    assert not {*range(120, 180), 200, 201} & set(kept)
    assert {203, 204, None} <= set(kept) and len(set(range(120)) & set(kept)) > 110
    assert "abcdef123" not in kept[202] and kept[202].startswith(clean[2][::-1])
    assert kept[None] == clean[3][::-1] and kept[203] == ""


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    folder = str(tmp_path)
    write(spark, folder, "documents", [], "doc_id long, text string")
    write(spark, folder, "labels", [], "doc_id long, toxic int")
    write(spark, folder, "benchmark", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, folder).count() == 0
