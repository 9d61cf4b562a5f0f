"""Hot keys: one slot, one page or one feature holding a large share of all rows."""

import datetime as dt
import json

from pyspark.sql import functions as F
from parkflow.operators import pages as P
from parkflow.operators import views as V

UTC = dt.timezone.utc
HOT = "2024-01-01T17:00:00Z"


def _history(spark, copies=30000, others=60000):
    hot = spark.range(copies).select(F.lit(HOT).alias("dt"), (F.col("id") % 500).cast("string").alias("id"),
                                     F.lit("Hub").alias("development"), (F.col("id") % 300).cast("string").alias("availableLots"),
                                     F.lit("1.3").alias("lat"), F.lit("103.8").alias("lon"), F.lit("k").alias("_dt"))
    spread = spark.range(others).select(
        F.concat(F.lit("2024-01-01T"), F.lpad((F.col("id") % 12 + 5).cast("string"), 2, "0"), F.lit(":00:00Z")).alias("dt"),
        F.col("id").cast("string").alias("id"), F.lit("Site").alias("development"),
        (F.col("id") % 250).cast("string").alias("availableLots"), F.lit("1.4").alias("lat"), F.lit("103.9").alias("lon"),
        F.lit("k").alias("_dt"))
    return hot.unionByName(spread)


def test_view_sizes_with_a_hot_slot(spark):
    history = _history(spark)
    rows = [(i, 1704128400000, (i * 20) % 260, i % 2 == 0) for i in range(200)]
    requests = spark.createDataFrame(rows, "request_id long, slot_ms long, min_available int, hide_large boolean")
    got = {r["request_id"]: r["n_rows"] for r in V.view_sizes(history, requests).collect()}
    counts = [i % 300 for i in range(30000)]
    for rid, _, n, hide in rows:
        assert got[rid] == sum(1 for a in counts if a >= n and (not hide or a <= 200))


def test_a_page_landed_thousands_of_times_counts_once(spark):
    ts = dt.datetime(2024, 1, 1, 15, 0, tzinfo=UTC)
    page = json.dumps({"value": [{"CarParkID": str(i)} for i in range(7)]})
    one = [("f", ts, 0, ts, 200, page, None), ("f", ts, 500, ts, 200, '{"value":[]}', None)]
    pages = spark.createDataFrame(one, "feed string, poll_ts timestamp, skip long, fetched_at timestamp, "
                                       "status int, body string, error string")
    copies = pages.where("skip = 0").withColumn("_c", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("_c")
    many = copies.unionByName(pages)
    assert [(r["fetched"], r["truncated"]) for r in P.poll_counts(many).collect()] == [(7, False)]
    assert P.kept_items(many).count() == 7
