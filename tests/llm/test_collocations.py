"""Collocations against plain counting of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pulsekit.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, f string"


def plain(rows, support, most):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= support and len(p) > 1}
        covered = {q[i : i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * b >= 100 * frequent[q[i : i + k]]}
        scored = []
        for p in frequent.keys() - covered:
            score, k = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(result)


@pytest.mark.parametrize(("support", "shard_bytes"), [(12, 10**6), (12, 2000), (3, 300)])
def test_phrases_match_plain_counting(spark, support, shard_bytes):
    draw = random.Random(support)
    vocabulary = ["a", "B", "c", "é", "Ée", "dd", "e.g", "x\x1cy", "日本", "f"]
    texts = [None, "", " . ", "a b a b a b a", "Z" * 50_000] + ["".join(draw.choice(vocabulary) + draw.choice([" "] * 9 + ["\t", ", ", "\n", "\x0b", " ! "]) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    rows = [(i, t, draw.choice(["en", "en", "de", None, "und"]), "x", "y") for i, t in enumerate(texts + ["once upon a time, once upon a time"] * 30)]
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(7), support=support, most=40, shard_bytes=shard_bytes)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, support, 40)


def test_first_pass_reports_no_more_for_more_phrases(spark):
    texts = spark.range(3000).selectExpr("'en' AS lang", "concat_ws(' ', transform(sequence(1, 40), i -> hash(id, i))) AS text").coalesce(2)
    counted = collocations.counted_slots(texts, 100, 10**6)
    assert 0 < counted.count() <= 2 * collocations.SLOTS // collocations.CHUNK
    assert not collocations.full_slots(counted, 100).any()


def test_slots_add_up_over_tasks(spark):
    texts = spark.range(0, 90, 1, 3).selectExpr("'en' AS lang", "'one two' AS text")
    counted = collocations.counted_slots(texts, 80, 10**6)
    assert np.bitwise_count(collocations.full_slots(counted, 80)).sum() == 3  # one, two, one two
    assert not collocations.full_slots(counted, 91).any()


def test_a_task_reports_each_phrase_once(spark):
    """However many shards its texts fill."""
    texts = spark.range(0, 900, 1, 2).selectExpr("'en' AS lang", "'one two' AS text")
    every = np.full(collocations.SLOTS // 8, 255, np.uint8)
    counted = collocations.counted_phrases(texts, every, 100).collect()
    assert sorted(map(tuple, counted)) == sorted([("en", 0, "", 900), ("en", 1, "one", 450), ("en", 1, "two", 450), ("en", 2, "one two", 450)] * 2)


@pytest.mark.parametrize("held", [1, 5, 100])
def test_added_up_counts_keep_their_sum(monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD", held)
    batches = [pa.RecordBatch.from_pylist([{"lang": "en", "length": 1, "phrase": p, "f": i} for p in "abc"[: i % 3 + 1]]) for i in range(20)]
    total = lambda found: {p: sum(r["f"] for b in found for r in b.to_pylist() if r["phrase"] == p) for p in "abc"}
    assert total(list(collocations.added_up(iter(batches)))) == total(batches)


def test_scores_beyond_64_bits(spark, monkeypatch):
    rows = [("en", 0, "", 10**13), ("en", 1, "a", 10**12), ("en", 1, "b", 3 * 10**12), ("en", 2, "a b", 10**12)]
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, length int, phrase string, f long"))
    assert collocations.collocations(None).first()["score"] == 1000 * 10**25 // (3 * 10**24)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
