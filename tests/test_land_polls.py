"""Polls land whole, once, however their pages arrive; against working it out from all pages at the end."""

import datetime as dt
import json
import random

from parkflow.schemas import PAGE_SCHEMA
from parkflow.streaming.poll import land_polls, landed_polls, read_landed_pages

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 10, 6, 30, tzinfo=UTC)


def made_up_responses():
    """Made-up polls of two feeds: failed, empty, missing, repeated and late pages."""
    rng, rows = random.Random(4), []
    for feed, lag in (("a", 0), ("b", 900)):
        for poll in range(12):
            poll_ts = START + dt.timedelta(minutes=5 * poll)
            for number in range(rng.randint(1, 5)):
                body = rng.choice([json.dumps({"value": [{"CarParkID": str(number)}]})] * 6 + ['{"value":[]}', None, "{bad", "{}"])
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                    late = rng.choice([0, 1, 2, 2, 700])
                    rows.append((feed, poll_ts, 500 * number, poll_ts + dt.timedelta(seconds=lag + late), None if body is None else 200, body, "timeout" if body is None else None))
            rows.append((feed, poll_ts, 500 * (number + 1), poll_ts + dt.timedelta(seconds=lag + 3), 200, '{"value": []}', None))
    return sorted(rows, key=lambda r: r[3])


def rank(body):
    try:
        items = json.loads(body or "").get("value")
    except ValueError:
        return 0
    return 0 if items is None else 2 if items else 1


def expected(rows):
    polls = {}
    for feed, poll_ts, skip, fetched, _, body, _ in rows:
        pages = polls.setdefault((feed, poll_ts), {})
        pages[skip] = min(pages.get(skip, (fetched, 9)), (fetched, rank(body)))
    for key, pages in polls.items():
        end = min((s for s, p in pages.items() if p[1] < 2), default=None)
        if end is not None and all(s in pages for s in range(0, end, 500)):
            yield (*key, max(pages[s][0] for s in range(0, end + 1, 500)), end // 500)


def test_polls_land_once_and_whole(spark, scratch):
    rows, landing = made_up_responses(), f"{scratch}/landing"
    # Responses that arrived at the same time stay in one file; the job is stopped after each.
    cuts = [0, *(next(i for i in range(n, len(rows)) if rows[i][3] != rows[i - 1][3]) for n in (20, 45)), len(rows)]

    def run():
        pages = spark.readStream.schema(PAGE_SCHEMA).parquet(f"{scratch}/responses")
        land_polls(pages, landing, f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()

    for low, high in zip(cuts, cuts[1:]):
        spark.createDataFrame(rows[low:high], PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/responses")
        run()
    run()
    want = sorted(expected(rows))
    assert 5 < len(want) < 24
    got = [(r.feed, r.poll_ts.astimezone(UTC), r.whole_at.astimezone(UTC), r.pages) for r in landed_polls(spark, landing).collect()]
    assert sorted(got) == want
    pages = spark.read.schema(PAGE_SCHEMA).parquet(landing)
    assert pages.count() == sum(p[3] + 1 for p in want) == pages.select("feed", "poll_ts", "skip").distinct().count()
    assert read_landed_pages(spark, landing).isStreaming
