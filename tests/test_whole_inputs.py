"""Inputs that must not lose or double rows: odd JSON, line breaks in names, lagging feeds, replays."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from parkflow.functions.json import parse_payload
from parkflow.operators import pages as P
from parkflow.operators.sites import site_series, stuck_sensors
from parkflow.operators.views import slot_labels
from parkflow.schemas import PAGE_SCHEMA
from parkflow.sources.feed import poll_feed
from parkflow.streaming.poll import land_polls, publish_batch, read_landed_pages, read_poll_counts, read_published, start_poll_job


@pytest.mark.parametrize(("text", "dt"), [
    ('{"dt":"x"}', "x"), (' {"dt":"x"} ', "x"), ('{"dt":"a}]b"}', "a}]b"), ("{'dt':'x'}", None), ('{"dt":"x"} junk', None),
    ('{"dt":"x"}{"dt":"y"}', None), ('{"dt":NaN}', None), ('{"dt":"x"}]', None), ('{"dt":"x"}],[{"dt":"y"}', None),
    ('{"dt":"x"},"id":"2"', None), ('[{"dt":"x"}]', None), ("", None), ("null", None), ("5", None)])
def test_a_payload_is_exactly_one_object(spark, text, dt):
    parsed = spark.createDataFrame([(text,)], "value string").select(parse_payload("value").alias("r")).first().r
    assert (parsed and parsed.dt) == dt


def page(spark, body):
    return spark.createDataFrame([("f", None, 0, None, 200, body, None)], PAGE_SCHEMA)


def test_an_odd_element_does_not_spoil_its_page(spark):
    df = page(spark, '{"value":[{"CarParkID":"a"},5,{"CarParkID":"b"}]}')
    assert [r.id for r in P.unnest_pages(df).orderBy("item_index").collect()] == ["a", None, "b"]
    assert P.failed_pages(df).count() == 0


@pytest.mark.parametrize(("body", "reason"), [
    ('{"value":[]}', None), ("{'value':[]}", "malformed"), ('{"value":[', "malformed"), ('{"value":5}', "no_value"), ("[1]", "no_value"),
    ("null", "no_value"), ('{"value":[],"value":[]}', None), (None, "error")])
def test_why_a_page_failed(spark, body, reason):
    assert [r.reason for r in P.failed_pages(page(spark, body)).collect()] == ([reason] if reason else [])


def test_coverage_counts_every_poll_at_any_interval(spark):
    body = json.dumps({"value": [{"CarParkID": "a"}]})
    rows = [("f", minute * 60 + 1710054000, 0, 200, body) for minute in (0, 7, 14, 56, 60, 67)]
    df = spark.createDataFrame(rows, "feed string, s long, skip long, status int, body string").select(
        "feed", F.timestamp_seconds("s").alias("poll_ts"), "skip", F.lit(None).cast("timestamp").alias("fetched_at"), "status", "body", F.lit(None).cast("string").alias("error"))
    assert P.slot_coverage(df, minutes=7).agg(F.sum("n_polls")).first()[0] == 6


def test_lagging_feed_lands_whole_and_replays_publish_once(spark, scratch):
    """Made-up feeds: b has its polls later than a; the third page of a's first poll failed."""
    def put(feed, poll, pages):
        os.makedirs(folder := f"{scratch}/feeds/{feed}/{poll}")
        for skip, ids in pages.items():
            with open(f"{folder}/{skip}.json", "w") as f:
                f.write("{bad" if ids is None else json.dumps({"value": [{"CarParkID": i} for i in ids]}))

    def land():
        pages = poll_feed(spark, [f"{scratch}/feeds/a", f"{scratch}/feeds/b"], ["a", "b"])
        land_polls(pages, f"{scratch}/landing", f"{scratch}/landed", {"availableNow": True}).awaitTermination()

    for poll in range(3):
        put("a", poll, {0: "xy", 500: "z", 1000: None if poll == 0 else ""})
    put("b", 0, {0: "p", 500: ""})
    land()
    put("b", 1, {0: "q", 500: ""})
    put("b", 2, {0: "r", 500: ""})
    land()
    job = start_poll_job(read_landed_pages(spark, f"{scratch}/landing", polls_per_batch=1), f"{scratch}/messages", f"{scratch}/counts",
                         f"{scratch}/job", {"availableNow": True})
    job.awaitTermination()
    assert sorted(r.id for r in read_published(spark, f"{scratch}/messages").collect()) == sorted("xyz" * 3 + "pqr")
    counts = read_poll_counts(spark, f"{scratch}/counts").collect()
    assert len(counts) == 6 and [r.fetched for r in counts if r.truncated] == [3]

    pages = spark.read.schema(PAGE_SCHEMA).parquet(f"{scratch}/landing").where("feed = 'b'").select(*PAGE_SCHEMA.names)
    publish_batch(pages, 7, f"{scratch}/again", f"{scratch}/again-counts")
    os.remove(f"{scratch}/again/batch=7/_SUCCESS")
    shutil.copytree(f"{scratch}/again", f"{scratch}/kept")
    publish_batch(pages, 7, f"{scratch}/again", f"{scratch}/again-counts")
    assert read_published(spark, f"{scratch}/again").count() == 3


def test_site_reports_with_a_site_of_many_sections(spark):
    """Made-up readings: one site has thousands of rows in each slot."""
    hours = [f"2024-03-10T{h:02d}:00:00Z" for h in range(6)]
    hot = spark.range(6000).select(F.element_at(F.array(*map(F.lit, hours)), (F.col("id") % 6 + 1).cast("int")).alias("dt"), F.lit("hot").alias("id"),
                                   F.lit("C").alias("lotType"), (F.floor(F.col("id") / 6) % 4).cast("string").alias("availableLots"))
    few = [(hours[0], "a", None, "5"), (hours[1], "a", None, "n/a"), (hours[3], "a", None, "5 free"), (hours[4], "a", None, "6"), ("10/03/24", "a", None, "1")]
    df = hot.union(spark.createDataFrame(few, "dt string, id string, lotType string, availableLots string"))
    stuck = {r.id: (r.slots, r.counts) for r in stuck_sensors(df).collect()}
    assert stuck == {"a": (2, [5]), "hot": (6, [0, 1, 2, 3])}
    series = site_series(df).where("id = 'a'").orderBy("slot").collect()
    assert [(r.lowest, r.highest) for r in series] == [(5, 5), (None, None), (None, None), (5, 5), (6, 6), (None, None)]
