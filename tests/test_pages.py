"""Feed pages: cut-off at the first failed or empty page, item extraction, counts, failures."""

import datetime as dt
import json

import pytest

from parkflow.operators import pages as P

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 15, 58, 10, tzinfo=UTC)
PAGE_DDL = "feed string, poll_ts timestamp, skip long, fetched_at timestamp, status int, body string, error string"


def body(n, start=0):
    items = [{"CarParkID": str(start + i), "Area": "North", "Development": f"Site {start + i}",
              "Location": "1.3 103.8", "AvailableLots": start + i, "LotType": "C"} for i in range(n)]
    return json.dumps({"odata.metadata": "x", "value": items})


def poll(spark, *bodies, feed="f", ts=T0):
    rows = [(feed, ts, 500 * i, ts, 200 if b is not None else None, b, None if b is not None else "timeout")
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGE_DDL)


@pytest.mark.parametrize("bodies, kept, fetched, truncated", [
    ((body(500), body(3), body(0)), [0, 500], 503, False),
    ((body(3), body(500), body(0)), [0, 500], 503, False),
    ((body(500), None, body(9)), [0], 500, True),
    ((body(0),), [], 0, False),
    # Made-up broken bodies: a cut-off page and a rate-limit reply without a value array.
    ((body(2), '{"value":[', body(4)), [0], 2, True),
    ((body(2), '{"fault":"rate limited"}', body(4)), [0], 2, True),
    ((body(2), body(4)), [0, 500], 6, False),
])
def test_paging_cut_off(spark, bodies, kept, fetched, truncated):
    pages = poll(spark, *bodies)
    assert sorted(r["skip"] for r in P.trim_pages(pages, measured=False).collect()) == kept
    counts = P.poll_counts(pages).collect()
    assert [(r["fetched"], r["truncated"]) for r in counts] == [(fetched, truncated)]


def test_trim_is_per_poll_and_per_feed(spark):
    a = poll(spark, body(2), body(0), feed="a")
    b = poll(spark, body(2), body(2), body(2), body(0), feed="b")
    got = sorted((r["feed"], r["skip"]) for r in P.trim_pages(a.unionByName(b)).collect())
    assert got == [("a", 0), ("b", 0), ("b", 500), ("b", 1000)]


def test_repeated_pages_count_once_but_trim_keeps_them(spark):
    pages = poll(spark, body(2), body(3), body(0))
    twice = pages.unionByName(pages.where("skip = 500"))
    assert P.trim_pages(twice, measured=False).count() == 3
    assert P.poll_counts(twice).first()["fetched"] == 5


def test_unnest_binds_numbers_as_text_and_ignores_other_fields(spark):
    weird = json.dumps({"value": [{"CarParkID": 7, "Development": "Café \"N\"", "Location": None,
                                   "AvailableLots": "12.9", "Area": "x"}, None]})
    pages = poll(spark, weird, None)
    got = [tuple(r) for r in P.unnest_pages(pages).select("item_index", "id", "development", "location",
                                                          "availableLots", "lotType").collect()]
    assert sorted(got, key=lambda r: r[0]) == [(0, "7", "Café \"N\"", None, "12.9", None),
                                               (1, None, None, None, None, None)]


def test_failed_pages_reasons_and_precedence(spark):
    # Failed, malformed and value-less responses are made up for the test.
    rows = [("f", T0, 0, T0, 200, body(1), None), ("f", T0, 500, T0, None, None, "timeout"),
            ("f", T0, 500, T0, 200, "{oops", None), ("f", T0, 1000, T0, 200, "{oops", None),
            ("f", T0, 1500, T0, 429, '{"fault":"slow down"}', None), ("f", T0, 2000, T0, 200, body(0), None)]
    got = {r["skip"]: (r["reason"], r["status"]) for r in P.failed_pages(spark.createDataFrame(rows, PAGE_DDL)).collect()}
    assert got == {500: ("error", None), 1000: ("malformed", 200), 1500: ("no_value", 429)}


def test_stamp_slot_per_poll(spark):
    pages = poll(spark, body(1), body(0)).unionByName(poll(spark, body(1), ts=dt.datetime(2024, 1, 1, 15, 2, 59, tzinfo=UTC)))
    got = sorted(r["dt"] for r in P.poll_slots(pages).collect())
    assert got == ["2024-01-01T15:00:00Z", "2024-01-01T16:00:00Z"]
