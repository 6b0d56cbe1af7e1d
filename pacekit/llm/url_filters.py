"""Judge web captures by the block and allow lists that were in force when they were fetched.

A list is a log of dated entries: a rule starts to block or to allow, or is
removed. Each entry holds until the next one for the same rule, which gives every
rule a sequence of validity intervals. A capture is joined with the rules
that its address falls under, each as of the time of the fetch. The most specific
rule decides.

A rule is a domain (``example.com``, also for the domains below it) or a host with
the first parts of a path (``www.example.com/shop/``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach, sized_for_broadcast

ADDRESS = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+)(?::\d*)?([^?#\s]*)"


def normal_rule(rule: Column) -> Column:
    """The rule as addresses are compared with it: its host in lower case without a final dot, its path as it is."""
    host = F.substring_index(F.trim(rule), "/", 1)
    return F.concat(plain_host(host), F.substring(F.trim(rule), F.length(host) + 1, F.length(rule)))


def plain_host(host: Column) -> Column:
    return F.regexp_replace(F.lower(host), r"\.+$", "")


def rules_for(url: Column, labels: int, parts: int) -> Column:
    """Rules that an address can fall under: its domains, and its host with each leading part of its path.

    ``labels`` and ``parts`` are the most that any rule has of each, so an address
    of any length gives no more candidates than could match.
    """
    host = plain_host(F.regexp_extract(url, ADDRESS, 1))
    names, path = F.split(host, r"\."), F.split(F.regexp_extract(url, ADDRESS, 2), "/")
    last = F.slice(names, -F.least(F.size(names), F.lit(labels)), labels)
    domains = F.transform(last, lambda _, i: F.array_join(F.slice(last, i + 1, F.size(last)), "."))
    paths = F.transform(F.slice(path, 2, parts), lambda _, i: F.concat(
        host, F.lit("/"), F.array_join(F.slice(path, F.lit(2), i), "/"), F.when(i > 0, "/").otherwise("")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def intervals(entries: DataFrame) -> DataFrame:
    """Turn entries (``rule``, ``action``, ``listed_at``) into ``rule``, ``action``, ``since`` and ``until`` (exclusive).

    Actions are ``block``, ``allow`` and ``remove``. Of entries for one rule at the same
    time, ``block`` wins, then ``allow``. Entries with a null are ignored.
    """
    order = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).when(F.col("action") == "remove", 0)
    entries = entries.withColumn("rule", normal_rule(F.col("rule")))
    one = entries.where(order.isNotNull() & F.col("rule").isNotNull() & F.col("listed_at").isNotNull()).groupBy(
        "rule", F.col("listed_at").alias("since")).agg(F.max_by("action", order).alias("action"))
    until = F.lead("since").over(Window.partitionBy("rule").orderBy("since"))
    return one.withColumn("until", until).where("action <> 'remove'").select("rule", "action", "since", "until")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``verdict`` (``block``, ``allow`` or null), ``rule`` and ``listed_since`` to every capture.

    Repeated captures are judged once and kept. A capture without a readable
    address or a time has no verdict. Columns of these names that ``captures``
    already has are replaced.
    """
    captures = captures.drop(*{"verdict", "rule", "listed_since"} - {url, fetched_at})
    valid, small = sized_for_broadcast(intervals(entries))
    asked = captures.select(F.col(url).alias("url"), F.col(fetched_at).alias("at")).distinct()
    labels, parts = valid.agg(F.max(F.size(F.split("rule", r"\."))), F.max(F.size(F.split("rule", "/")))).first()
    asked = asked.select("url", "at", F.explode(rules_for(F.col("url"), labels or 1, parts or 1)).alias("rule"))
    active = asked.join(F.broadcast(valid) if small else valid, "rule").where(
        (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
    best = active.groupBy("url", "at").agg(F.max(F.struct(F.length("rule"), "rule", "action", "since")).alias("best"))
    decided = best.select(F.col("url").alias(url), F.col("at").alias(fetched_at), F.col("best.action").alias("verdict"),
                          F.col("best.rule").alias("rule"), F.col("best.since").alias("listed_since"))
    return attach(captures, decided, [url, fetched_at], how="left", null_safe=True)
