"""Blank views against comparing each request with every stored row."""

import datetime as dt
import random

from parkflow.operators.blank_views import blank_views

UTC = dt.timezone.utc
HISTORY = "dt string, availableLots string, file_path string, file_mtime timestamp"
REQUESTS = "request_id long, requested_at timestamp, slot_ms long, min_available int, hide_large boolean"


def text(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def test_equals_comparing_all_rows(spark):
    rng, start, rows, requests = random.Random(5), int(dt.datetime(2023, 12, 31, 22, tzinfo=UTC).timestamp()), [], []
    # Slots minutes, hours, days and years apart.
    slots = sorted({start + step * n for step in (300, 3600, 86400, 86400 * 150) for n in range(6)})
    for slot in slots:
        for file in range(rng.choice([0, 1, 2])):
            for _ in range(3):
                arrived = dt.datetime.fromtimestamp(slot + rng.choice([60, 4000, 200000]), UTC)
                rows.append((text(slot), rng.choice(["3", "25", "150", "900", "n/a"]), f"{slot}-{file}", arrived))
    rows += [("31/12/23 22:00:00", "25", "odd", dt.datetime(2020, 1, 1, tzinfo=UTC)), (None, "25", "odd", dt.datetime(2020, 1, 1, tzinfo=UTC))]
    for number in range(300):
        slot = rng.choice(slots) + rng.choice([0, 0, 0, 300])
        asked = dt.datetime.fromtimestamp(slot + rng.choice([60, 3000, 90000]), UTC)
        requests.append((number, asked, slot * 1000 + rng.choice([0, 999]), rng.choice([None, 0, 20, 200, 500]), rng.random() < 0.5))
    files = {}
    for row in rows:
        files[row[2]] = max(files.get(row[2], row[3]), row[3])
    expected = set()
    for number, asked, slot_ms, low, hide in requests:
        slot = text(slot_ms // 1000)
        fits = [(r[0], files[r[2]]) for r in rows if r[0] and r[0].endswith("Z") and r[1].isdigit() and low is not None and low <= int(r[1]) <= (200 if hide else 10**9)]
        filled = min((at for d, at in fits if d == slot), default=None)
        if filled is None or filled > asked:
            expected.add((number, slot, filled and filled.timestamp(), max((d for d, at in fits if d < slot and at <= asked), default=None)))
    found = blank_views(spark.createDataFrame(rows, HISTORY), spark.createDataFrame(requests, REQUESTS)).selectExpr("*", "unix_seconds(filled_at) as s").collect()
    assert len(found) == len(expected) and {(r.request_id, r.slot, r.s, r.instead) for r in found} == expected
    assert len({e[3] for e in expected}) > 5


def test_an_earlier_slot_is_found_across_any_span(spark):
    from parkflow.operators.blank_views import blank_views
    dts = ["1969-12-30T23:00:00Z", "2024-03-08T07:00:00Z", "2024-03-10T06:55:00Z", "2024-03-10T07:55:00Z"]
    history = spark.createDataFrame([(dt, str(10 * (4 - i)), dt) for i, dt in enumerate(dts)], "dt string, availableLots string, file_path string")
    history = history.selectExpr("*", "timestamp '2024-03-10 07:56:00Z' as file_mtime")
    requests = spark.createDataFrame([(i, 1710057600000, 10 * i) for i in range(1, 6)], "request_id long, slot_ms long, min_available int")
    requests = requests.selectExpr("*", "false as hide_large", "timestamp '2024-03-10 08:01:00Z' as requested_at")
    found = {r["request_id"]: r["instead"] for r in blank_views(history, requests).collect()}
    assert found == {1: dts[3], 2: dts[2], 3: dts[1], 4: dts[0], 5: None}
