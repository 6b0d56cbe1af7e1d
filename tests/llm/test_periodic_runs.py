"""Runs of repeated passages against a plain search, on words made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pacekit.llm.periodic_runs import periodic_runs, runs


def plain_runs(words, min_length, min_repeats):
    """Try every period from the shortest on; a stretch keeps the first one that fits."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start >= period:
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(min_length, min_repeats * p))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_a_plain_search(letters):
    chance = random.Random(letters)
    for _ in range(400):
        words = chance.choices(range(letters), k=chance.randint(0, 40))
        if chance.random() < 0.4:
            words = (words[: chance.randint(1, 7)] * 40)[: len(words)]
        for least in ((2, 2), (6, 4)):
            assert [tuple(r) for r in runs(np.array(words, np.int64), *least).tolist()] == plain_runs(words, *least)


def test_texts_of_one_batch_do_not_meet(spark):
    long = "go " * 50_000
    texts = ["a b " * 4, "a b a", "b a b", None, "", " \n", "x a b a b a b a b a y", "A a A a A a", long, "a b " * 4]
    rows = spark.createDataFrame([(i if i else None, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in periodic_runs(rows.coalesce(1)).collect()}
    at = {k: [tuple(x) for x in r["runs"]] for k, r in found.items()}
    assert at[None] == at[9] == [(0, 8, 2)] and at[6] == [(1, 9, 2)] and at[8] == [(0, 50_000, 1)]
    assert not any(at[k] for k in (1, 2, 3, 4, 5, 7))
    assert [found[k]["collapsed"] for k in (None, 1, 3, 4, 5, 6, 8)] == ["a b", "a b a", "", "", "", "x a b y", "go"]
    assert found[3]["n_words"] == 0 and found[6]["n_words"] == 11
    assert periodic_runs(rows.limit(0)).count() == 0
