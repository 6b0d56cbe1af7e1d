"""Groups of similar texts against all-pairs comparison, on words made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pacekit.llm import linking
from pacekit.llm.near_duplicates import near_duplicate_groups
from pacekit.llm.ngram_join import FREQUENT, marks, ngram_groups

WORDS = [f"w{i}" for i in range(3000)]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts, size, percent):
    sets, group = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def edited(words, n, chance):
    words = list(words)
    for at in chance.sample(range(len(words)), n):
        words[at] = f"new{chance.random()}"
    return words


@pytest.mark.parametrize("percent", [75, 90, 97])
def test_similar_sets_share_a_mark(percent):
    chance = np.random.default_rng(percent)
    for _ in range(3000):
        n = int(chance.integers(10, 300))
        union = chance.integers(0, 2**63, n, dtype=np.uint64)
        union |= np.where(chance.random(n) < chance.random(), FREQUENT, np.uint64(0))
        differ = chance.permutation(n)[: n * (100 - percent) // 100]
        cut = int(chance.integers(0, len(differ) + 1))
        a, b = (np.sort(np.delete(union, part)) for part in (differ[:cut], differ[cut:]))
        assert len(differ) == 0 or len(np.intersect1d(marks(a, percent), marks(b, percent)))


@pytest.mark.parametrize("groups, size, percent", [(near_duplicate_groups, 5, 75), (ngram_groups, 3, 90)])
def test_groups_equal_all_pairs_in_any_order(spark, groups, size, percent):
    chance = random.Random(size)
    texts = [None, "", " ", "one", "ONE", "one two", "w1 " * 40, "w1 " * 50]
    for n in (12, 30, 80, 200):
        for _ in range(12):
            base = chance.choices(WORDS, k=n)
            texts += [" ".join(edited(base, chance.randint(0, n // 12), chance)) for _ in range(4)] + [" ".join(base[: n * 9 // 10])]
    for _ in range(2):
        rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, band int")
        assert sorted(tuple(r) for r in groups(rows).collect()) == plain_groups(texts, size, percent)
        chance.shuffle(texts)


@pytest.mark.parametrize("original", [0, 300])
def test_edited_copies_are_compared_with_their_original_only(spark, monkeypatch, original):
    chance, pairs = random.Random(5), []
    base = chance.choices(WORDS, k=300)
    texts = [" ".join(edited(base, 7, chance)) for _ in range(300)]
    texts.insert(original, " ".join(base))

    def counted(*args, search=linking._left_to_compare):
        found = linking.stage(search(*args), "counted")
        pairs.append(found.count())
        return found

    monkeypatch.setattr(linking, "_left_to_compare", counted)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicate_groups(rows).collect()} == {0}
    assert sum(pairs) < len(texts)


def test_odd_keys_and_empty_tables(spark):
    text = " ".join(WORDS[:50])
    rows = [(None, text), (3, text), (3, text), (2, text + " more"), (None, None)]
    found = ngram_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r[0] or 0, r[2] or 0) for r in found) == [(0, 0), (0, 0), (2, 2), (3, 2), (3, 2)]
    assert ngram_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
