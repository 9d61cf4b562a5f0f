"""The paged feed data source over replayed page files."""

import json
import os

from parkflow.operators.pages import poll_counts, trim_pages
from parkflow.sources.feed import poll_feed, scan_feed


def page(n):
    return json.dumps({"value": [{"CarParkID": str(i), "AvailableLots": i, "LotType": "C"} for i in range(n)]})


def write_poll(folder, pages, stamp="2024-01-01T15:58:10+00:00"):
    os.makedirs(folder, exist_ok=True)
    for skip, text in pages.items():
        name = f"{skip}.error" if text is None else f"{skip}.json"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("timeout" if text is None else text)
    with open(os.path.join(folder, "poll_ts.txt"), "w", encoding="utf-8") as f:
        f.write(stamp)


def test_scan_reads_until_the_first_empty_page(spark, scratch):
    write_poll(f"{scratch}/p", {0: page(3), 3: page(3), 6: page(1), 9: page(0)})
    pages = scan_feed(spark, [f"{scratch}/p"], ["f"], page_size=3, partitions_per_endpoint=2)
    trimmed = sorted(r["skip"] for r in trim_pages(pages, measured=False).collect())
    assert trimmed == [0, 3, 6]
    assert [(r["fetched"], r["truncated"]) for r in poll_counts(pages).collect()] == [(7, False)]


def test_scan_marks_a_failed_request_as_truncation(spark, scratch):
    write_poll(f"{scratch}/p", {0: page(3), 3: None, 6: page(3), 9: page(0)})
    pages = scan_feed(spark, [f"{scratch}/p"], ["f"], page_size=3, partitions_per_endpoint=3)
    assert [(r["fetched"], r["truncated"]) for r in poll_counts(pages).collect()] == [(3, True)]


def test_poll_stream_reads_one_poll_per_folder(spark, scratch):
    write_poll(f"{scratch}/feed/p1", {0: page(2), 2: page(0)}, "2024-01-01T15:58:10+00:00")
    write_poll(f"{scratch}/feed/p2", {0: page(1), 2: page(0)}, "2024-01-01T16:03:10+00:00")
    q = (poll_feed(spark, [f"{scratch}/feed"], ["f"], page_size=2, partitions_per_endpoint=1)
         .writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    landed = spark.read.parquet(f"{scratch}/out")
    got = sorted((r["fetched"]) for r in poll_counts(landed).collect())
    assert got == [1, 2]


def test_many_polls_are_read_in_fewer_tasks(spark, scratch):
    for i in range(40):
        write_poll(f"{scratch}/p{i}", {0: page(2), 2: page(1), 4: page(0)})
    pages = scan_feed(spark, [f"{scratch}/p{i}" for i in range(40)], [f"f{i}" for i in range(40)], page_size=2, partitions_per_endpoint=4)
    assert pages.rdd.getNumPartitions() <= 64
    assert sorted(r["fetched"] for r in poll_counts(pages).collect()) == [3] * 40
