"""Importance resampling and its checksums against plain versions, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pacekit.llm.prefix_sums import run_checksums
from pacekit.llm.target_sampling import sample_like

TEXTS = ["Hello, World foo", "", "é A b-c 12", "x" * 300 + " y\tz", "!!", "漢字 ひ x\x00y", "one"]


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def word_runs(text, longest):
    return [" ".join(words(text)[i : i + k]) for k in range(1, longest + 1) for i in range(len(words(text)) - k + 1)]


def test_checksums_of_runs_equal_those_of_their_bytes():
    for size, (text_of, sums) in enumerate(run_checksums(TEXTS, 4), 1):
        expected = [(i, crc32(" ".join(words(t)[k : k + size]).encode()))
                    for i, t in enumerate(TEXTS) for k in range(len(words(t)) - size + 1)]
        assert list(zip(text_of.tolist(), sums.tolist())) == expected


def plain_sample(rows, target, percent, longest):
    def buckets(text):
        return [crc32(r.encode()) % 10_000 for r in word_runs(text, longest)]

    here, there = Counter(b for _, t in rows for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    n_here, n_there = here.total() + 10_000, there.total() + 10_000
    result, able = {}, []
    for key, text in rows:
        gains = [math.floor(1000 * math.log((there[b] + 1) * n_here / ((here[b] + 1) * n_there))) for b in buckets(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        result[key] = [len(gains), weight, score, None]
        if len(words(text)) >= 20:
            able.append((-score, key))
    for rank, (_, key) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        result[key][3] = rank
    return result


def test_sample_equals_a_plain_one(spark):
    chance = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(chance.choices(vocabulary[i % 3 * 20 :], k=chance.randint(15, 60))) for i in range(400)]
    rows = list(enumerate([*TEXTS, None, *texts, *texts[:40]]))
    target = [" ".join(vocabulary[:20]), None, ""]
    docs = spark.createDataFrame([(k, t, 1) for k, t in [*rows, (None, texts[0])]], "doc_id long, text string, score int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r[0]: r for r in sample_like(docs, wanted, percent=25).collect()}
    assert found[None]["score"] is None and found[None]["rank"] is None and len(found) == len(rows) + 1
    whole = docs.where("doc_id IS NOT NULL")
    for longest in (1, 3):
        found = {r[0]: list(r)[1:] for r in sample_like(whole, wanted, percent=25, longest=longest).collect()}
        assert found == plain_sample(rows, target, 25, longest)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sample_like(none, none).count() == 0
    some = spark.createDataFrame([(1, "a " * 30), (2, "b " * 30)], "doc_id long, text string")
    assert {r["rank"] for r in sample_like(some, none, percent=100).collect()} == {1, 2}
