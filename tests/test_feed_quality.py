"""Feed-quality jobs: slot coverage, message lag, resent payloads, against hand-counted rows."""

import datetime as dt
import json

from parkflow.operators.messages import message_lag, resent_messages
from parkflow.operators.pages import slot_coverage

UTC = dt.timezone.utc
PAGE_DDL = "feed string, poll_ts timestamp, skip long, fetched_at timestamp, status int, body string, error string"
MSG_DDL = "topic string, partition int, offset long, timestamp timestamp, value binary"


def body(n):
    return json.dumps({"value": [{"CarParkID": str(i)} for i in range(n)]})


def t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


def payload(slot, i):
    return json.dumps({"dt": slot, "id": str(i), "lotType": "C"}).encode()


def test_slot_coverage_shows_missing_and_doubled_polls(spark):
    rows = []
    for poll, pages in [(t(15, 0, 5), [body(3), body(0)]),          # slot 15:00
                        (t(15, 11, 0), [body(2), None, body(5)]),   # slot 15:10, cut short
                        (t(15, 12, 40), [body(1), body(0)])]:       # late poll, also slot 15:10
        for i, b in enumerate(pages):
            rows.append(("f", poll, 500 * i, poll, 200 if b else None, b, None if b else "timeout"))
    got = {r["dt"]: tuple(r)[1:] for r in slot_coverage(spark.createDataFrame(rows, PAGE_DDL)).collect()}
    assert got == {"2024-01-01T15:00:00Z": (1, 2, 3, False),
                   "2024-01-01T15:05:00Z": (0, 0, 0, False),
                   "2024-01-01T15:10:00Z": (2, 5, 3, True)}


def _messages(spark):
    # Made-up log with a corrupted payload and a null one.
    slot = "2024-01-01T16:00:00Z"
    base = dt.datetime(2024, 1, 1, 16, 0, tzinfo=UTC)
    rows = [("t", 0, 0, base + dt.timedelta(seconds=10.25), payload(slot, 1)),
            ("t", 0, 1, base + dt.timedelta(seconds=20.5), payload(slot, 2)),
            ("t", 0, 2, base + dt.timedelta(minutes=30), payload(slot, 1)),
            ("t", 0, 3, base, b"{bad"),
            ("t", 0, 4, base, None),
            ("t", 1, 0, base, payload(slot, 1))]
    return spark.createDataFrame(rows, MSG_DDL)


def test_message_lag_per_slot(spark):
    rows = message_lag(_messages(spark)).collect()
    assert [(r["dt"], r["n_messages"], r["min_lag_s"], r["median_lag_s"], r["max_lag_s"], r["n_late"])
            for r in rows] == [("2024-01-01T16:00:00Z", 4, 0.0, 15.0, 1800.0, 1)]
    assert message_lag(_messages(spark)).first()["median_lag_s"] == (10 + 20) / 2


def test_resent_payloads_per_partition(spark):
    rows = resent_messages(_messages(spark)).collect()
    assert [(r["partition"], r["n_copies"], r["first_offset"], r["last_offset"]) for r in rows] == [(0, 2, 0, 2)]
