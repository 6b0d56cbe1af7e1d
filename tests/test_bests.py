"""Personal-best alerts over a feed that arrives in parts, with postings made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pacekit import jobs
from pacekit.streaming.feed import FEED_SCHEMA

START = dt.datetime(2024, 5, 1, 23, 50)


def test_alerts_do_not_depend_on_batches_or_order(spark, tmp_path):
    chance = random.Random(8)
    columns = FEED_SCHEMA.fieldNames()
    postings = []
    for i in range(300):
        known = {"posting_id": i, "received_at": START + dt.timedelta(minutes=chance.randint(0, 4000)),
                 "athlete_id": chance.choice(["a", "b", " a", None]), "event_distance": chance.choice(["50km", "6h"]),
                 "athlete_avg_speed": chance.choice(["n/a", f"{chance.uniform(5, 15):.3f}"]), "event_name": "run"}
        postings.append(tuple(known.get(c) for c in columns))
    best, expected = {("a", "50km"): 9.0, ("b", "6h"): 14.0}, set()
    place = {c: i for i, c in enumerate(columns)}
    for p in sorted(postings, key=lambda p: (p[1], p[0])):
        key, text = (p[place["athlete_id"]], p[place["event_distance"]]), p[place["athlete_avg_speed"]]
        if key[0] and text != "n/a":
            if key in best and float(text) > best[key]:
                expected.add(p[0])
            best[key] = max(float(text), best.get(key, 0))
    results = spark.createDataFrame([("a", "50km", "9"), ("b", "6h", "14"), (None, "6h", "1")],
                                    "athlete_id string, event_distance string, athlete_avg_speed string")
    for order in (False, True):
        chance.shuffle(postings)
        folder = f"{tmp_path}/{order}"
        results.write.parquet(f"{folder}/race_results.parquet")
        for i, part in enumerate((postings[:200], postings[150:])):  # some are delivered again
            spark.createDataFrame(part, FEED_SCHEMA).write.parquet(f"{folder}/result_feed{i}.parquet")
            found = [r["posting_id"] for r in jobs.personal_best_alerts(spark, folder, f"{folder}/alerts").collect()]
        assert len(found) == len(expected) and set(found) == expected
