"""Expressions against plain-Python brute force on generated inputs."""

import datetime as dt
import re
import zoneinfo

from hypothesis import given, settings
from hypothesis import strategies as st

from parkflow.functions.text import leading_int, location_token
from parkflow.functions.time import directory_key, epoch_seconds, iso_utc_text, slot_epoch
from parkflow.operators.views import at_slot

UTC = dt.timezone.utc
SGT = zoneinfo.ZoneInfo("Asia/Singapore")
INSTANTS = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
    lambda d: d.replace(microsecond=0, tzinfo=UTC))


def python_slot(t: dt.datetime, minutes: int) -> dt.datetime:
    hour = t.replace(minute=0, second=0)
    steps = int(t.minute / minutes + 0.5)
    return hour + dt.timedelta(minutes=minutes * steps)


@settings(max_examples=30, deadline=None)
@given(st.lists(INSTANTS, min_size=1, max_size=40), st.sampled_from([1, 5, 9, 10, 15]))
def test_slot_text_and_key_match_python(spark, instants, minutes):
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    s = slot_epoch(epoch_seconds("t"), minutes)
    got = [(r[0], r[1]) for r in df.select(iso_utc_text(s), directory_key(s)).collect()]
    expected = []
    for t in instants:
        slot = python_slot(t, minutes)
        expected.append((slot.strftime("%Y-%m-%dT%H:%M:%SZ"), slot.astimezone(SGT).strftime("%Y%m%d_%H%M")))
    assert got == expected


def python_leading_int(text):
    if text is None:
        return None
    m = re.match(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**63 <= v < 2**63 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t+-0123456789.eExa/n", max_size=12)), min_size=1, max_size=40))
def test_leading_int_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    assert [r[0] for r in df.select(leading_int("a")).collect()] == [python_leading_int(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" 12.", max_size=8)), min_size=1, max_size=40))
def test_location_tokens_match_python_split(spark, locations):
    df = spark.createDataFrame([(t,) for t in locations], "location string")
    got = [tuple(r) for r in df.select(location_token("location", 0), location_token("location", 1)).collect()]
    expected = []
    for t in locations:
        parts = None if t is None else t.split(" ")
        expected.append((None, None) if parts is None else (parts[0], parts[1] if len(parts) > 1 else None))
    assert got == expected


PAGE_KINDS = st.one_of(st.integers(min_value=0, max_value=4), st.sampled_from(["failed", "malformed", "no_value"]))


def _page_body(kind):
    import json
    if kind == "failed":
        return None
    if kind == "malformed":
        return '{"value":['
    if kind == "no_value":
        return '{"fault":"rate limited"}'
    return json.dumps({"value": [{"CarParkID": str(i)} for i in range(kind)]})


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(PAGE_KINDS, min_size=1, max_size=5), min_size=1, max_size=4),
       st.lists(st.integers(min_value=0, max_value=19), max_size=3))
def test_trim_and_counts_match_python(spark, polls, copies):
    from parkflow.operators.pages import poll_counts, trim_pages
    # Made-up polls: page item counts, failed requests and broken bodies are generated.
    base = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    rows = []
    for p, kinds in enumerate(polls):
        ts = base + dt.timedelta(minutes=5 * p)
        for i, kind in enumerate(kinds):
            b = _page_body(kind)
            rows.append(("f", ts, 500 * i, ts, 200 if b is not None else None, b, None if b is not None else "x"))
    rows += [rows[c % len(rows)] for c in copies]
    pages = spark.createDataFrame(rows, "feed string, poll_ts timestamp, skip long, fetched_at timestamp, "
                                        "status int, body string, error string")
    expected_kept, expected_counts = [], {}
    for p, kinds in enumerate(polls):
        ts = base + dt.timedelta(minutes=5 * p)
        stop = next((i for i, k in enumerate(kinds) if not isinstance(k, int) or k == 0), None)
        n = sum(k for k in kinds[:stop]) if stop is not None else sum(kinds)
        expected_counts[ts] = (n, stop is not None and not isinstance(kinds[stop], int))
        expected_kept += [(ts, 500 * i) for i in range(len(kinds)) if stop is None or i < stop]
    expected_kept += [(r[1], r[2]) for r in (rows[c % (len(rows) - len(copies))] for c in copies)
                      if (r[1], r[2]) in set(expected_kept)]
    got_kept = sorted((r["poll_ts"].astimezone(UTC), r["skip"]) for r in trim_pages(pages, measured=False).collect())
    assert got_kept == sorted(expected_kept)
    got_counts = {r["poll_ts"].astimezone(UTC): (r["fetched"], r["truncated"]) for r in poll_counts(pages).collect()}
    assert got_counts == expected_counts


def _python_color(a, stops):
    from fractions import Fraction
    stops = sorted(stops)
    if a <= stops[0][0]:
        return stops[0][1]
    if a >= stops[-1][0]:
        return stops[-1][1]
    for (v0, c0), (v1, c1) in zip(stops, stops[1:]):
        if v0 <= a <= v1:
            ch = []
            for i in (1, 3, 5):
                x0, x1 = int(c0[i:i + 2], 16), int(c1[i:i + 2], 16)
                value = x0 + Fraction(x1 - x0) * Fraction(a - v0, v1 - v0)
                ch.append(int(value + Fraction(1, 2)) if value >= 0 else None)
            return "#%02X%02X%02X" % tuple(ch)
