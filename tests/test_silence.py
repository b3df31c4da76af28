"""Silent meters: late messages, restarts and reports while the consumer runs. Records are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

from keyed_analytics.plans.inputs import TOPIC_SCHEMA
from keyed_analytics.session import new_run_dir
from keyed_analytics.sources.topics import append_to_topic, stream_topic
from keyed_analytics.streaming.consume import AVAILABLE_NOW
from keyed_analytics.streaming.silence import silences, watch_activity

T0 = dt.datetime(2020, 6, 1)


def at(day: float) -> dt.datetime:
    return T0 + dt.timedelta(days=day)


def records(spark, arrival: float, *sent):
    """Records arriving on day ``arrival`` with messages ``(meter, day)``; a text is a payload of its own."""
    msgs = [m if isinstance(m, str) else json.dumps({"mp_id": m[0], "event_time": at(m[1]).isoformat()}) for m in sent]
    return spark.createDataFrame([(str(i), None, m, "0", i, at(arrival)) for i, m in enumerate(msgs)], TOPIC_SCHEMA)


def report(spark, root):
    return sorted(map(tuple, silences(spark, root).collect()))


def test_reports_are_corrected_by_late_messages_also_after_a_restart(spark):
    root = new_run_dir(spark, "silence-test")
    assert report(spark, root) == []
    topic = f"{root}/topic"

    def start():
        return watch_activity(stream_topic(spark, topic, TOPIC_SCHEMA), root, f"{root}/subscription")

    append_to_topic(records(spark, 14, (1, 0), (2, 0), "{}"), topic)
    with start() as consumer:
        consumer.catch_up()
        assert report(spark, root) == []  # exactly 14 days are not yet a silence
        append_to_topic(records(spark, 40, (2, 39), "no message, but it shows the time"), topic)
        consumer.catch_up()
        assert report(spark, root) == [(1, at(0), None), (2, at(0), at(39))]
    append_to_topic(records(spark, 40, (2, 10), (1, 30)), topic)
    with start() as consumer:
        consumer.catch_up()
        assert report(spark, root) == [(1, at(0), at(30)), (2, at(10), at(39))]


def test_any_order_and_split_gives_the_silences_between_all_messages(spark):
    rng = random.Random(3)
    sent = [(m, round(rng.uniform(0, 200) * 24) / 24) for m in range(5) for _ in range(3 + 5 * m)]
    expected = []
    for meter in range(5):
        days = sorted({d for m, d in sent if m == meter}) + [None]
        expected += [(meter, at(a), b if b is None else at(b)) for a, b in zip(days, days[1:]) if (200 if b is None else b) - a > 14 + 1e-9]
    for parts in (1, 4):
        root = new_run_dir(spark, "silence-split")
        rng.shuffle(sent)
        for i in range(parts):
            append_to_topic(records(spark, 200, *sent[i::parts]).coalesce(1), f"{root}/topic")
        topic = stream_topic(spark, f"{root}/topic", TOPIC_SCHEMA, max_files_per_trigger=1)
        watch_activity(topic, root, f"{root}/subscription", AVAILABLE_NOW).wait()
        assert report(spark, root) == sorted(expected, key=lambda r: r[:2])
