"""URL lists against a plain search, on addresses and entries made up for the test."""

from __future__ import annotations

import random

from pacekit.llm.url_filters import judge_captures

HOSTS = ["bad.example", "www.Bad.example", "good.example", "BAD.example.", "a.b.bad.example"]
RULES = ["Bad.example", "www.bad.example/Shop/", "good.example.", "b.BAD.example", "Bad.example/"]


def host_of(text):
    return text.lower().rstrip(".")


def falls_under(url, rule):
    host, _, path = url.removeprefix("http://").partition("/")
    domain, slash, part = rule.partition("/")
    if not slash:
        return host_of(host) == host_of(domain) or host_of(host).endswith("." + host_of(domain))
    return host_of(host) == host_of(domain) and path.startswith(part)


def test_verdicts_equal_a_plain_search(spark):
    chance = random.Random(9)
    entries = [(chance.choice(RULES), chance.choice(["block", "allow", "remove"]), t) for t in chance.sample(range(100), 40)]
    captures = [(i, f"http://{chance.choice(HOSTS)}/{chance.choice(['', 'Shop', 'Shop/x', 'shop/x'])}", chance.randint(0, 100))
                for i in range(200)]
    found = judge_captures(spark.createDataFrame(captures, "id int, url string, fetched_at int"),
                           spark.createDataFrame(entries, "rule string, action string, listed_at int"))
    found = {r["id"]: r["verdict"] for r in found.collect()}
    for i, url, at in captures:
        latest = {}
        for rule, action, since in sorted(entries, key=lambda e: e[2]):
            if since <= at and falls_under(url, rule):
                host, slash, path = rule.partition("/")
                latest[host_of(host) + slash + path] = action
        active = {rule: action for rule, action in latest.items() if action != "remove"}
        assert found[i] == (active[max(active, key=len)] if active else None)
