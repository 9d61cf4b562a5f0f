"""Streaming jobs: ingest equals batch, restarts add nothing twice, late rows keep their slot."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from parkflow.operators.messages import decode_messages, to_history
from parkflow.sources.messages import read_messages
from parkflow.streaming.ingest import  start_ingest
from parkflow.streaming.poll import publish_batch, read_poll_counts, read_published

UTC = dt.timezone.utc
MSG_DDL = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def payload(slot, i, lot="C"):
    return json.dumps({"dt": slot, "id": str(i), "development": f"Site {i}", "location": "1.3 103.8",
                       "availableLots": str(i), "lotType": lot}).encode()


def land(spark, folder, values, first_offset):
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("t", 0, first_offset + i, ts, None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MSG_DDL).coalesce(1).write.mode("append").parquet(folder)


def ingest(spark, root):
    q = start_ingest(read_messages(spark, f"{root}/log"), f"{root}/cars", f"{root}/quarantine",
                     f"{root}/checkpoint", trigger={"availableNow": True})
    q.awaitTermination()


def test_poll_batch_is_idempotent(spark, scratch):
    ts = dt.datetime(2024, 1, 1, 15, 58, 10, tzinfo=UTC)
    page = json.dumps({"value": [{"CarParkID": "7", "Location": "1 2", "AvailableLots": 5, "LotType": "C"}]})
    rows = [("f", ts, 0, ts, 200, page, None), ("f", ts, 500, ts, 200, '{"value":[]}', None)]
    pages = spark.createDataFrame(rows, "feed string, poll_ts timestamp, skip long, fetched_at timestamp, "
                                        "status int, body string, error string")
    for _ in range(2):
        publish_batch(pages, 0, f"{scratch}/messages", f"{scratch}/counts")
    published = read_published(spark, f"{scratch}/messages").collect()
    assert len(published) == 1 and published[0]["dt"] == "2024-01-01T16:00:00Z"
    assert json.loads(bytes(published[0]["value"])) == {"dt": "2024-01-01T16:00:00Z", "id": "7", "location": "1 2",
                                                        "availableLots": "5", "lotType": "C"}
    assert [(r["fetched"], r["truncated"]) for r in read_poll_counts(spark, f"{scratch}/counts").collect()] == [(1, False)]
    assert read_published(spark, f"{scratch}/messages").where(F.col("key").isNotNull()).count() == 0


def test_export_rebuilds_from_retained_history_and_reports_expired(spark, scratch):
    from parkflow.streaming.export import start_export

    tree = f"{scratch}/history"
    files = {"cars/_dt=20240310_1000/old.csv": ("2024-03-10T02:00:00Z,1,Old,30,1.3,103.8\n", dt.datetime(2024, 3, 10, 2, 5, tzinfo=UTC)),
             "cars/_dt=20240310_1955/new.csv": ("2024-03-10T11:55:00Z,2,New,150,1.4,103.9\n", dt.datetime(2024, 3, 10, 11, 56, tzinfo=UTC))}
    for name, (text, mtime) in files.items():
        os.makedirs(os.path.dirname(f"{tree}/{name}"), exist_ok=True)
        with open(f"{tree}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
        os.utime(f"{tree}/{name}", (mtime.timestamp(), mtime.timestamp()))
    expired = []
    q = start_export(spark, tree, f"{scratch}/main.geojson", f"{scratch}/cp",
                     clock=lambda: dt.datetime(2024, 3, 10, 12, 0, tzinfo=UTC),
                     on_expired=lambda listing: expired.extend(r["file_path"] for r in listing.collect()),
                     trigger={"availableNow": True})
    q.awaitTermination()
    document = json.load(open(f"{scratch}/main.geojson", encoding="utf-8"))
    assert [f["properties"]["id"] for f in document["features"]] == ["2"]
    assert document["features"][0]["properties"]["color"] == "#34BCBB"
    assert len(expired) == 1 and expired[0].endswith("old.csv")


def test_export_can_expire_by_slot_key(spark, scratch):
    from parkflow.streaming.export import rebuild_export

    tree = f"{scratch}/history"
    now = dt.datetime(2024, 3, 10, 12, 0, tzinfo=UTC)
    # An old slot (02:00 UTC) written into a new file: kept by age, expired by slot.
    os.makedirs(f"{tree}/cars/_dt=20240310_1000", exist_ok=True)
    with open(f"{tree}/cars/_dt=20240310_1000/late.csv", "w", encoding="utf-8") as f:
        f.write("2024-03-10T02:00:00Z,1,Old slot,30,1.3,103.8\n")
    by_age, by_slot = [], []
    rebuild_export(spark, tree, f"{scratch}/a.geojson", now, on_expired=lambda l: by_age.extend(l.collect()))
    rebuild_export(spark, tree, f"{scratch}/b.geojson", now, on_expired=lambda l: by_slot.extend(l.collect()), by="slot")
    assert by_age == [] and len(by_slot) == 1
