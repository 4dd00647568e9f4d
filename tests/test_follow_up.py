"""Next events from two live streams against a plain search."""

import random
from datetime import datetime, timedelta

from tidemark.operators.follow_up import next_events, settle
from tidemark.settings import rocksdb_state
from tidemark.sources.replay import record_arrivals, replay_arrivals
from tidemark.streaming.run import APPEND, AVAILABLE_NOW, drain
from tidemark.streaming.sinks import read_batches, sink_change_log

SCHEMA = "seq int, patient string, at timestamp, ward int"
START = datetime(2025, 3, 3)


def test_a_start_waits_until_no_earlier_event_can_come():
    events = [(50, "b"), (90, "c")]
    assert settle([(10, "a")], events, 60, 49) == ([], [(50, (10, "a"))])
    assert settle([(10, "a")], events, 60, 50) == ([((10, "a"), (50, "b"))], [])
    assert settle([(50, "a")], events, 30, 80) == ([((50, "a"), None)], [])


def test_next_events_of_two_streams(spark, scratch):
    rng = random.Random(4)

    def rows(n):
        # In order but for a minute; the row at the end moves the clock past all others.
        out = [(i, rng.choice(["1", "2", "3", None]), START + timedelta(minutes=5 * i, seconds=rng.randrange(60)), rng.randrange(9)) for i in range(n)]
        return [*out, (n, "9", START + timedelta(days=9), 0), (n + 1, "9", START + timedelta(days=9), 0)]

    feeds = {"starts": rows(120), "events": rows(60)}
    for name, feed in feeds.items():
        record_arrivals(spark.createDataFrame(feed, SCHEMA), f"{scratch}/{name}", ["seq"], 4)
    found = next_events(*[replay_arrivals(spark, f"{scratch}/{name}") for name in feeds], "patient", "at", "ward", "1 hour", "2 minutes")
    with rocksdb_state(spark):
        query = sink_change_log(found, f"{scratch}/out", f"{scratch}/progress", AVAILABLE_NOW, APPEND)
    drain(query)

    want = []
    for _, patient, at, ward in feeds["starts"][:-2]:
        if patient:
            later = [(t, w) for _, p, t, w in feeds["events"] if p == patient and at < t <= at + timedelta(hours=1)]
            want.append((patient, at, ward, *min(later, default=(None, None))))
    got = [(r.patient, r.at, r.ward, r.next_time, r.next_value) for r in read_batches(spark, f"{scratch}/out").where("patient <> '9'").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {row[3] is None for row in want} == {True, False}
