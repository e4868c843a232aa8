"""Training-data operators against brute force, public tokenizers and exact round trips.

All texts are made up for the tests, secrets included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

import corpus_pipeline
from cepage.llm import (jaccard_join, merge_replay, prefix_counts, quality, queries, secret_scan, string_tiling,
                        suffix_dedup, toxicity, training_order)
from cepage.llm.queries import tokenizer_file
from cepage.llm.textarrays import text_blocks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["a", "b", "'s", "'re", "'", "s", " ", "  ", "\n", "\t", "　", "\xa0", "é", "漢", "5", "!", "''", "😀", "the",
          "ing", "\r\n", "\x1c", "aaaa", "\x00", "▁", "<s>"]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def odd_texts():
    chance = random.Random(1)
    texts = ["".join(chance.choices(PIECES, k=chance.randint(0, 40))) for _ in range(3000)]
    return [*texts, "", None, "a" * 5000, " " * 3000]


def rows_of(texts):
    return list(enumerate(texts))


def test_byte_pairs_match_tiktoken(spark, odd_texts):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=merge_replay.load_merges(path).ranks, special_tokens={})
    found = merge_replay.encode_texts(spark.createDataFrame(rows_of(odd_texts), SCHEMA), path).collect()
    for row in found:
        text = odd_texts[row.doc_id] or ""
        assert row.ids == public.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert len(found) == len(odd_texts)


def test_pipeline_returns_decoded_texts(spark):
    texts = ["two words", " é漢\n", ""]
    found = corpus_pipeline.encode(spark, spark.createDataFrame(rows_of(texts), SCHEMA), "").collect()
    assert {row.doc_id: bytes(row.decoded).decode() for row in found} == dict(enumerate(texts))


def test_prefix_counts_match_sentencepiece(spark, odd_texts):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in prefix_counts.count_tokens(spark.createDataFrame(rows_of(odd_texts), SCHEMA), path, 20).collect():
        text = odd_texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert len(model.encode(text[:row.fitting_chars])) <= 20
        if not row.over_limit:
            assert row.fitting_chars == len(text)


def packed_by_hand(texts, public, length):
    """Tokens of all texts, each followed by the end id, in sequences of equal length."""
    ids = [i for text in texts for i in [*public.encode_ordinary(text or ""), public.n_vocab]]
    ids += [public.n_vocab] * (-len(ids) % length)
    return [np.array(ids[i:i + length], "<u2").tobytes() for i in range(0, len(ids), length)]


def test_shards_hold_all_sequences_in_order(spark, odd_texts, tmp_path):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=merge_replay.load_merges(path).ranks, special_tokens={})
    docs = spark.createDataFrame(rows_of(odd_texts), SCHEMA).coalesce(1)
    packed = training_order.store(training_order.pack_sequences(docs, path, 64))
    shards = str(tmp_path / "shards")
    training_order.write_shards(packed, shards, "key", 100)
    expected = packed_by_hand(odd_texts, public, 64)
    slots = training_order.permute(np.arange(len(expected)), len(expected), "key").tolist()
    found = {row.slot: row for row in training_order.read_shards(spark, shards, 0, 100).collect()}
    assert {slot: bytes(row.tokens) for slot, row in found.items()} == dict(zip(slots, expected))
    assert {key for row in found.values() for key in row.doc_ids} == set(range(len(odd_texts)))
    for row in found.values():
        [file] = (tmp_path / "shards" / f"shard={row.shard}").glob("part-*")
        with file.open("rb") as shard:
            shard.seek(row.offset)
            assert shard.read(128) == bytes(row.tokens)
    rest = training_order.read_shards(spark, shards, 250, 100).collect()
    assert sorted(row.slot for row in rest) == list(range(250, len(expected)))
    assert all(row == found[row.slot] for row in rest)


def test_no_documents_give_no_sequences(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    found = training_order.shuffled_sequences(docs, tokenizer_file("byte_bpe_50k.tiktoken"), str(tmp_path / "none"))
    assert found.collect() == []


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000])
def test_permutation_is_complete(total):
    assert sorted(training_order.permute(np.arange(total), total, "k").tolist()) == list(range(total))


def repeated_by_hand(texts):
    size = suffix_dedup.REPEAT_BYTES
    texts = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + size] for text in texts for i in range(len(text) - size + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = True
        yield (len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
               hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest())


@pytest.mark.parametrize("broadcast", [0, suffix_dedup.BROADCAST_ITEMS])
def test_repeats_match_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(suffix_dedup, "BROADCAST_ITEMS", broadcast)
    chance = random.Random(5)
    blocks = ["ab" * 150, "x", "é漢" * 70, "q" * 500, *("".join(chance.choices("abcdef ", k=n)) for n in (210, 260))]
    texts = ["".join(chance.choice(blocks)[chance.randint(0, 30):] + "".join(chance.choices("xyz", k=chance.randint(0, 90)))
                     for _ in range(chance.randint(0, 5))) for _ in range(120)] + [None, "", "z" * 3000]
    # Lines as long as the distance at which no window holds the same gram twice, and one byte off.
    texts += [("".join(chance.choices("ghijklmnop", k=suffix_dedup.GRAMS + more - 1)) + "\n") * times
              for more in (-1, 0, 1) for times in (2, 3, 4, 8)]
    found = {row.doc_id: tuple(row)[1:] for row in
             suffix_dedup.remove_repeats(spark.createDataFrame(rows_of(texts), SCHEMA)).drop("kept").collect()}
    assert found == dict(enumerate(repeated_by_hand(texts)))


def components_by_hand(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    label = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(one), label[i]) for i, one in enumerate(sets)}


def test_components_match_brute_force(spark):
    chance = random.Random(7)
    texts = [None, "", "one", "ONE", "a b c d e"]
    for _ in range(12):
        base = chance.choices("abcdefghijklmnop", k=chance.randint(5, 120))
        for _ in range(12):
            words = list(base)
            for _ in range(chance.randint(0, 4)):
                words[chance.randrange(len(words))] = str(chance.randint(0, 99))
            texts.append(" ".join(words))
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == components_by_hand(texts)


def test_one_document_of_each_component_stays(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(2, text, 1), (1, text, 2), (1, text, 2), (3, None, 3)], SCHEMA + ", component_id long")
    assert sorted(row.doc_id for row in jaccard_join.drop_near_duplicates(docs).collect()) == [1, 3]


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_texts_never_merge_through_their_key(spark, monkeypatch, broadcast):
    if broadcast == "-1":
        monkeypatch.setattr(jaccard_join, "broadcast_if_small", lambda table: table)
    one, two, three, four = (" ".join(f"{word}{i}" for i in range(20)) for word in ("red", "green", "blue", "grey"))
    rows = [(None, one), (None, two), (None, two + " more"), (None, None), (7, one), (7, three), (7, three), (7, ""),
            (8, three + " more"), (9, four), (None, four), (-1, four + " more")]
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        kept = [tuple(row) for row in jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    green = [row for row in kept if row in rows[1:3]]
    assert len(green) == 1
    assert Counter(kept) == Counter([*green, (None, None), (7, one), (7, three), (7, ""), (-1, four + " more")])


def secrets_by_hand(text):
    text, found = text or "", []
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assign = re.sub(r"^\(\?:", "(?i:", assign)
    found += [(m.start(), 1, m.end()) for m in re.finditer(assign, text, re.A) if len(m[1]) >= 6]
    found += [(m.start(), 2, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 3, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secrets_match_brute_force_and_are_scanned_once(spark, tmp_path):
    chance = random.Random(3)
    pieces = ["password", "TOKEN", ":", "=", '"', "'", " ", "é", "😀", "abc123", "AKIA", "A" * 9, "0af" * 5, "\n", "api_key"]
    texts = ["".join(chance.choices(pieces, k=chance.randint(0, 30))) for _ in range(800)] + [None, "", "AKIA" * 9]
    docs, ledger = spark.createDataFrame(rows_of(texts), SCHEMA), str(tmp_path / "ledger")
    for _ in range(2):
        for row in secret_scan.find_secrets(docs, ledger).collect():
            assert [(s.start, s.rule, s.end) for s in row.spans if s.rule <= 3] == secrets_by_hand(texts[row.doc_id])
        assert spark.read.parquet(ledger).count() == len({text or "" for text in texts})
    masked = secret_scan.mask_secrets(docs, ledger)
    assert masked.columns == docs.columns and masked.count() == len(texts)
    assert not any(secrets_by_hand(row.text) for row in masked.collect())


def test_secret_report_counts_kinds_and_digests_places(spark, tmp_path):
    # Made-up credentials.
    texts = ["password=abcdef1 AKIA" + "A" * 16 + " " + "0af" * 9, "token: " + "0af" * 8, "token=abc", "", None]
    spark.createDataFrame(rows_of(texts), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row for row in queries.document_secrets(spark, str(tmp_path), str(tmp_path / "ledger")).collect()}
    assert sorted(found) == list(range(len(texts)))
    for key, text in enumerate(texts):
        spans = secrets_by_hand(text)
        listed = ",".join(f"{('assign', 'access', 'hex')[rule - 1]}:{start}:{end}" for start, rule, end in spans)
        row = found[key]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == rule for s in spans) for rule in (1, 2, 3)]
        assert row.spans == listed and row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_reordered_passages_are_found(spark):
    first, second = "alpha beta gamma delta epsilon zeta", "one two three four five six seven"
    benchmark = spark.createDataFrame([(7, f"{first}. {second}."), (8, "too short"), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Before {second.upper()}, between {first} after"), (2, first[:15]), (3, None),
                                  (4, ""), (5, f"{first}. {second}.")], SCHEMA)
    found = {row.doc_id: row for row in string_tiling.contamination(docs, benchmark).collect()}
    assert {key for key, row in found.items() if row.contaminated} == {1, 5} and found[1].item_ids == [7]
    assert string_tiling.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert {row.doc_id for row in string_tiling.drop_contaminated(docs, benchmark).collect()} == {2, 3, 4}


def test_longest_tile_wins():
    item, text, sizes = np.array([0, 0]), np.array([10, 40]), np.array([7, 5])
    assert string_tiling.greedy_tiles(item, text, sizes) == [(0, 10, 7)]


def coverage_by_hand(item, text):
    """Greedy string tiling as published: take the longest match of free words until none has five."""
    free_item, free_text, covered = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while (i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
                       and free_item[i + n] and free_text[t + n]):
                    n += 1
                best = max(best, (n, -i, -t))
        n, i, t = best[0], -best[1], -best[2]
        if n < 5:
            return covered / len(item)
        free_item[i:i + n] = free_text[t:t + n] = [False] * n
        covered += n


def leaks_of(texts, items):
    benchmark = string_tiling.build_benchmark(list(range(len(items))), pa.array(items))
    return [dict(found) for block in text_blocks(pa.array(texts)) for found in string_tiling.leaked_items(block, benchmark)]


def test_tiles_match_brute_force():
    chance = random.Random(12)

    def text(longest):
        return " ".join(chance.choices("ab" if chance.random() < 0.3 else "abcdefg", k=chance.randint(0, longest)))

    items = [text(30) for _ in range(12)]
    texts = [text(40) + " " + " ".join(chance.choice(items).split()[chance.randint(0, 4):]) for _ in range(60)]
    for words, found in zip(map(str.split, texts), leaks_of(texts, items)):
        for number, item in enumerate(map(str.split, items)):
            if len(item) >= 5:
                share = coverage_by_hand(item, words)
                assert found.get(number, 0) == (share if share >= 0.5 else 0)
            else:
                assert (number in found) == (item == words and bool(item))


def test_text_that_repeats_itself():
    same, other = "same " * 100_000, "one two three four five six " * 10_000
    assert leaks_of([same, "same " * 40_000 + other, other], [same]) == [{0: 1.0}, {}, {}]
    assert leaks_of(["Yes, or no!", "yes or no then"], ["yes or no"]) == [{0: 1.0}, {}]


def test_benchmark_is_searched_in_slices(spark, monkeypatch):
    monkeypatch.setattr(string_tiling, "SLICE_BYTES", 40)
    items = [(n, f"item {n} asks for word {n} and {n} more") for n in range(9)]
    docs = spark.createDataFrame([(n, f"here {text} there") for n, text in items] + [(20, "clean"), (21, None)], SCHEMA)
    found = string_tiling.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {row.doc_id: row.item_ids for row in found} == {**{n: [n] for n in range(9)}, 20: [], 21: []}


def made_up_texts(count, marked, seed):
    chance = random.Random(seed)
    vocabulary = ["".join(chance.choices("aeioulnrst", k=chance.randint(2, 8))) for _ in range(400)]
    texts = []
    for i in range(count):
        words = chance.choices(vocabulary, k=chance.randint(60, 200))
        if marked[i]:
            words[::20] = ["blarghface"] * len(words[::20])
        texts.append(" ".join(words))
    return pa.array(texts)


def test_toxicity_on_unseen_texts():
    marked = np.arange(600) % 5 == 0
    texts = made_up_texts(600, marked, 2)
    model = toxicity.fit_toxicity(texts.slice(0, 300).filter(pa.array(marked[:300])), texts.slice(0, 300), 0.2)
    scores = np.concatenate([model.score(block) for block in text_blocks(texts.slice(300))])
    assert ((scores >= 0.5) == marked[300:]).mean() > 0.98
    assert toxicity.fit_toxicity(texts.slice(0, 0), texts, 0.0).score(next(text_blocks(texts))).max() < 0.5


def test_toxic_documents_go(spark):
    marked = np.arange(600) % 5 == 0
    rows = [*enumerate(made_up_texts(600, marked, 3).to_pylist()), (600, None), (601, ""), (None, "a b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(marked[i])) for i in range(300)] + [(600, None)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels)).collect()
    ids = {row.doc_id for row in kept}
    assert {600, 601, None} <= ids
    assert sum((i in ids) != marked[i] for i in range(600)) > 590
    empty = toxicity.train_toxicity(docs.limit(0), labels.limit(0))
    assert toxicity.drop_toxic(docs, empty).count() == len(rows)
    assert toxicity.drop_toxic(docs.limit(0), empty).count() == 0


def test_quality_on_unseen_texts():
    marked = np.arange(600) % 3 == 0
    texts = made_up_texts(600, marked, 4)
    model = quality.fit_quality(texts.slice(0, 300), ~marked[:300], 2 / 3)
    chances = np.concatenate([model.probability(block) for block in text_blocks(texts.slice(300))])
    assert ((chances >= 0.5) == ~marked[300:]).mean() > 0.95


def test_quality_is_learnt_from_labelled_rows(spark):
    marked = np.arange(600) % 3 == 0
    texts = made_up_texts(600, marked, 5).to_pylist()
    docs = spark.createDataFrame([*enumerate(texts), (600, None), (601, ""), (None, texts[1])], SCHEMA)
    labels = spark.createDataFrame([(i, int(not marked[i])) for i in range(300)] + [(600, 0), (601, None), (None, 1)],
                                   "doc_id long, quality int")
    rows = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert len(rows) == 603
    kept = {row.doc_id: row.kept for row in rows}
    assert sum(kept[i] != marked[i] for i in range(300, 600)) > 285
    assert not kept[600] and not kept[601]
    untrained = quality.train_quality(docs, labels.limit(0))
    assert all(row.kept != row.base_failed for row in quality.score_quality(docs, untrained).collect())
    assert quality.score_quality(docs.limit(0), untrained).collect() == []


def test_text_counts():
    text = "a b c\na b c\n\n \nx#| é\nx#| é"
    counts = quality.text_counts(next(text_blocks(pa.array([text, None, ""]))))
    assert {name: values.tolist() for name, values in counts.items()} == {
        "n_words": [10, 0, 0], "word_chars": [14, 0, 0], "n_symbols": [4, 0, 0], "n_dup_lines": [2, 0, 0],
        "n_repeat_words": [6, 0, 0]}


def test_files_are_given():
    assert os.path.exists(tokenizer_file("byte_bpe_50k.tiktoken"))
