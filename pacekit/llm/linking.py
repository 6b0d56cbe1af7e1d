"""Groups of texts whose word shingles nearly agree, from marks that similar texts share.

An operator gives each text marks, such that two similar texts have one in common.
Texts that share a mark meet in its bucket. Pairs that meet are confirmed on their
full shingle sets, without giving all pairs of a large group:

1. Equal sets are one representative.
2. In each bucket, the representative that meets most others leads: of an original and
   its edited copies, that is the original, whatever the keys are. The others
   are compared with it, and the links found form groups.
3. Where a small bucket still holds several groups, their pairs are compared. In larger
   ones, an exact filter on rare shingles finds every pair that could link them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from pacekit.operators.components import components
from pacekit.llm.shingles import mix, shingle_sets
from pacekit.llm.texts import map_texts
from pacekit.operators.lookup import attach, stage

#: Pairs of one leader that are confirmed together.
PART_PAIRS = 256
#: Buckets with at most so many members give all their pairs.
SMALL_BUCKET = 16
#: A power of two.
CELLS = 256


def lists(rows: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit numbers as one Arrow column of lists."""
    values = np.concatenate(rows).astype(np.uint64, copy=False).view(np.int64) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(values))


def _columns(sets: list[np.ndarray], marks: list[np.ndarray]) -> list:
    digest = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
    return [np.array([len(s) for s in sets]), digest[:, 0], digest[:, 1], lists(marks)]


def _sketch(ngrams: np.ndarray) -> np.ndarray:
    """How many of a set's hashes fall into each of CELLS cells."""
    return np.minimum(np.bincount((ngrams & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS), 2**31 - 1)


def _shingles(texts: list[str], words: int) -> list[pa.Array]:
    sets = shingle_sets(texts, words)
    cells = np.concatenate([_sketch(s) for s in sets]).astype(np.int32)
    return [np.array([len(s) for s in sets]), lists(sets),
            pa.ListArray.from_arrays(pa.array(np.arange(0, len(cells) + 1, CELLS), pa.int32()), pa.array(cells))]


def _side_by_side(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs ``u``, ``part``, ``v`` with the sizes ``n_u``, ``n_v`` of their sets and the column's values ``a``, ``b``."""
    a, b = (sets.select(F.col("key").alias(k), F.col("n").alias(f"n_{k}"), F.col(column).alias(c)) for k, c in (("u", "a"), ("v", "b")))
    return pairs.join(b, "v").join(pairs.select("u", "part").distinct().join(a, "u"), ["u", "part"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``u``, ``v`` whose shingle sets are similar enough.

    Two sets differ in at least as many shingles as the counts of their cells do. Most pairs
    that are not similar fall by that, without their sets. A ``u`` with many pairs is met in
    several parts, so that they don't all land in one task.
    """
    many = pairs.groupBy("u").agg(F.ceil(F.count(F.lit(1)) / PART_PAIRS).cast("int").alias("parts")).where("parts > 1")
    parted = attach(pairs, many, ["u"], how="left").withColumn(
        "part", F.pmod(F.xxhash64("v"), F.coalesce("parts", F.lit(1))).cast("int")).select("u", "part", "v")
    apart = F.aggregate(F.zip_with("a", "b", lambda x, y: F.abs(x - y).cast("long")), F.lit(0).cast("long"), lambda n, d: n + d)
    near = stage(_side_by_side(parted, sets, "cells").where(
        (100 + percent) * apart <= (100 - percent) * (F.col("n_u") + F.col("n_v"))).select("u", "part", "v"), "near")
    wanted = near.select(F.explode(F.array("u", "v")).alias("key")).distinct()
    common = F.size(F.array_intersect("a", "b"))
    return _side_by_side(near, attach(sets, wanted, ["key"]), "shingles").where(
        100 * common >= percent * (F.col("n_u") + F.col("n_v") - common)).select("u", "v")


def _led(banded: DataFrame) -> DataFrame:
    """Members of buckets that hold several, with the ``leader`` of each: the one that meets most others."""
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stage(banded.join(shared, "band"), "buckets")
    met = members.groupBy("key").agg(F.sum("members").alias("met"))
    leaders = members.select("band", "key", "n").join(met, "key").groupBy("band").agg(
        F.min(F.struct((-F.col("met")).alias("met"), "key", "n")).alias("first"))
    return members.join(leaders.select("band", F.col("first.key").alias("leader"), F.col("first.n").alias("leader_n")), "band")


def _left_to_compare(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar, from buckets whose members are still in different groups."""
    parts = members.join(groups, "key", "left").select(
        "band", "members", "key", "n", F.coalesce("component", "key").alias("part"))
    several = parts.groupBy("band").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
    seen = Observation(uuid.uuid4().hex)
    parts = stage(parts.join(several.select("band"), "band").observe(seen, F.max("members").alias("members")), "mixed")
    most = seen.get["members"]
    if most is None:  # no such buckets
        return parts.select(F.col("key").alias("u"), F.col("key").alias("v"))
    small, large = (parts.where(F.expr(f"members {which} {SMALL_BUCKET}")) for which in ("<=", ">"))
    v = small.select("band", F.col("key").alias("v"), F.col("n").alias("n_v"), F.col("part").alias("part_v"))
    near = 100 * F.least("n", "n_v") >= percent * F.greatest("n", "n_v")
    pairs = small.join(v, "band").where((F.col("key") < F.col("v")) & (F.col("part") != F.col("part_v")) & near)
    pairs = pairs.select(F.col("key").alias("u"), "v")
    if most > SMALL_BUCKET:
        pairs = pairs.union(_rarely_shared(large.select("key", "part").distinct(), sets, percent))
    return stage(pairs.distinct(), "left")


def _rarely_shared(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different parts that may be similar, found by their rare shingles.

    Order all shingles from rare to frequent. If two sets of a and b shingles
    share at least s, their rarest common one is among the first a - s + 1 of the
    one and the first b - s + 1 of the other. Most texts of a large group differ
    by shingles of their own, which come first, so few pairs meet. The pairs of a
    shingle's main group are not looked at.
    """
    each = attach(sets, members, ["key"]).select("key", "part", "n", F.explode("shingles").alias("shingle"))
    seen = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("part").alias("main"),
                                       F.max("part").alias("last")).where("texts > 1")
    own = Window.partitionBy("key")
    rank = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("texts", "shingle"))
    first = each.join(seen, "shingle").withColumn("rank", rank).where(
        (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("main") < F.col("last")))
    first = stage(first.select("shingle", "key", "part", "n", "rank", "main"), "rare_shingles")
    u, v = (first.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("key", "part", "n", "rank", "main")])
            for side in "uv")
    shared = F.ceil((F.col("n_u") + F.col("n_v")) * percent / (100 + percent))
    near = (F.col("rank_u") <= F.col("n_u") - shared + 1) & (F.col("rank_v") <= F.col("n_v") - shared + 1)
    met = u.where("part_u <> main_u").join(v, "shingle").where(near & (F.col("part_u") != F.col("part_v")))
    return met.select(F.least("key_u", "key_v").alias("u"), F.greatest("key_u", "key_v").alias("v"))


def similar_groups(df: DataFrame, key: str, text: str, words: int, percent: int,
                   mark: Callable[[list[str]], tuple[list[np.ndarray], list[np.ndarray]]]) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` of every row.

    Two texts are linked when their sets of runs of ``words`` words share at least ``percent``
    percent of their union. ``mark`` gives a list of texts their shingle sets and marks.
    """
    signed = stage(map_texts(df, key, text, "n_shingles long, set_a long, set_b long, marks array<long>",
                             lambda: lambda texts: _columns(*mark(texts))).withColumnRenamed(key, "key"), "signatures")
    full = signed.where("n_shingles > 0 AND key IS NOT NULL")
    alike = full.groupBy("set_a", "set_b").agg(F.min(F.struct("key", F.col("n_shingles").alias("n"), "marks")).alias("first"))
    alike = stage(alike.select("set_a", "set_b", "first.*"), "representatives")

    members = stage(_led(alike.select("key", "n", F.explode("marks").alias("band")).repartition("band")), "members")
    met = members.select("key").distinct()
    texts = attach(df.select(F.col(key).alias("key"), F.col(text).alias("text")), met, ["key"])
    sets = map_texts(texts, "key", "text", "n long, shingles array<long>, cells array<int>",
                     lambda: lambda part: _shingles(part, words))
    if not full.groupBy("key").count().where("count > 1").isEmpty():  # else the sets needn't be moved
        sets = sets.dropDuplicates(["key"])
    sets = stage(sets, "shingles")

    near = 100 * F.least("n", "leader_n") >= percent * F.greatest("n", "leader_n")
    leads = members.where((F.col("key") != F.col("leader")) & near).select(F.col("leader").alias("u"), F.col("key").alias("v"))
    groups = components(_confirmed(stage(leads.distinct(), "leads"), sets, percent))
    left = _left_to_compare(members, groups.withColumnRenamed("node", "key"), sets, percent)
    more = None if left.isEmpty() else stage(_confirmed(left, sets, percent), "links")
    if more and not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("u"), F.col("component").alias("v")).union(more))

    named = alike.join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "set_a", "set_b", F.coalesce("component", "key").alias("component"))
    own = F.when(F.col("key").isNotNull(), F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), F.col("key")))
    return signed.select("key", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        F.col("key").alias(key), "n_shingles", own.alias("component_id"))
