"""Landed feed pages: one row per page request of a poll.

A poll ``(feed, poll_ts)`` requests skip 0, 500, 1000, ... A page is *failed* when its
body is null, is not valid JSON or has no ``value`` array, and *empty* when ``value``
has no elements. A poll ends at its first failed or empty page (its *stop*); pages
after it never count, even when they hold items. A short page does not end a poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.functions.json import parse_one, text_fields
from parkflow.functions.time import epoch_seconds, iso_utc_text, slot_epoch
from parkflow.operators.common import compute_once, materialize
from parkflow.schemas import ITEM_FIELDS, ITEM_SCHEMA, PAGE_BODY_SCHEMA

POLL_KEY = ("feed", "poll_ts")
PAGE_COLUMNS = ("feed", "poll_ts", "skip", "fetched_at", "status", "body", "error")

# Item field in the feed -> column name of a reading.
ITEM_TO_READING = {
    "CarParkID": "id",
    "Development": "development",
    "Location": "location",
    "AvailableLots": "availableLots",
    "LotType": "lotType",
}


def page_items(body="body") -> Column:
    """The page's ``value`` array, each item as JSON text; null when the page is failed."""
    b = F.col(body) if isinstance(body, str) else body
    return parse_one(b, PAGE_BODY_SCHEMA)["value"]


def page_failure(body="body") -> Column:
    """Why a page failed: 'error' (no body), 'malformed' (not JSON), 'no_value', else null."""
    b = F.col(body) if isinstance(body, str) else body
    return (F.when(b.isNull(), F.lit("error"))
            .when(page_items(b).isNotNull(), F.lit(None))
            .when(parse_one(b, T.StringType()).isNull() & (F.trim(b) != "null"), F.lit("malformed"))
            .otherwise(F.lit("no_value")))


def _ends_poll(items: Column) -> Column:
    return items.isNull() | (F.size(items) == 0)


def poll_stops(pages: DataFrame) -> DataFrame:
    """Per poll, the smallest skip whose page is failed or empty (polls without one are absent)."""
    return (compute_once(pages.select(*POLL_KEY, "skip", "body"), _items=page_items())
            .where(_ends_poll(F.col("_items")))
            .groupBy(*POLL_KEY).agg(F.min("skip").alias("_stop")))


def trim_pages(pages: DataFrame, measured: bool = True, scratch: str | None = None) -> DataFrame:
    """Keep, per poll, only the pages before the first failed or empty page.

    The stop of each poll comes from a partial aggregation over a narrow projection,
    so only one small row per poll is shuffled; the page bodies are joined to it in
    place. With ``measured`` the per-poll table is written first so that the join is
    planned from its real size (broadcast when small, shuffle join otherwise).
    """
    stops = poll_stops(pages)
    if measured:
        stops = materialize(stops, "poll-stops", scratch)
    return (pages.join(stops, list(POLL_KEY), "left")
            .where(F.col("_stop").isNull() | (F.col("skip") < F.col("_stop")))
            .select(*pages.columns))


def unnest_pages(pages: DataFrame) -> DataFrame:
    """One row per item of each page's ``value`` array, with its 0-based position.

    Every input row counts, repeats included; failed pages give no rows. Strings pass
    unchanged and JSON numbers become their decimal text. An element that is no object
    gives a row of nulls.
    """
    exploded = compute_once(pages.select(*POLL_KEY, "skip", F.posexplode(page_items()).alias("item_index", "_text")),
                            _item=text_fields(F.col("_text"), ITEM_SCHEMA))
    return exploded.select(
        *POLL_KEY, "skip", F.col("item_index").cast("int").alias("item_index"),
        *[F.col("_item")[f].alias(ITEM_TO_READING[f]) for f in ITEM_FIELDS])


def stamp_slot(df: DataFrame, minutes: int = 5, ts: str = "poll_ts", out: str = "dt") -> DataFrame:
    """Add the poll's slot as UTC text: the hour plus I*floor(m/I + 0.5) minutes."""
    return df.withColumn(out, iso_utc_text(slot_epoch(epoch_seconds(ts), minutes)))


def poll_slots(pages: DataFrame, minutes: int = 5) -> DataFrame:
    """One row per distinct poll with its slot text."""
    return stamp_slot(pages.select(*POLL_KEY).distinct(), minutes).select(*POLL_KEY, "dt")


def page_rows(pages: DataFrame) -> DataFrame:
    """One narrow row per landed page row: key columns, body digest, item count, flags.

    Each body is parsed once here and never travels further: ``_n`` items, ``_failed``
    (no usable value array), ``_empty`` (no items) and ``_ends`` (either).
    """
    keys = [c for c in PAGE_COLUMNS if c != "body"]
    items = F.col("_items")
    parsed = compute_once(pages.select(*PAGE_COLUMNS), _items=page_items())
    return parsed.select(*keys, F.sha2(F.col("body"), 256).alias("_digest"),
                         F.coalesce(F.size(items), F.lit(0)).cast("long").alias("_n"),
                         items.isNull().alias("_failed"),
                         F.coalesce(F.size(items) == 0, F.lit(False)).alias("_empty"),
                         _ends_poll(items).alias("_ends"))


def page_summary(pages: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """One narrow row per distinct landed page row: item count and whether it failed or is empty.

    Identical rows are removed on the small rows of :func:`page_rows` (a digest match
    stands for identical bodies), so no body is shuffled.
    """
    keys = [c for c in PAGE_COLUMNS if c != "body"]
    rows = page_rows(pages) if rows is None else rows
    return (rows.dropDuplicates(keys + ["_digest"])
            .select(*POLL_KEY, "skip", "_n", "_failed", "_empty"))


def counts_from_summary(summary: DataFrame) -> DataFrame:
    """Per poll: items before the stop and whether the page at the stop failed."""
    stops = (summary.where(F.col("_failed") | F.col("_empty"))
             .groupBy(*POLL_KEY).agg(F.min("skip").alias("_stop")))
    joined = summary.join(stops, list(POLL_KEY), "left")
    kept = F.col("_stop").isNull() | (F.col("skip") < F.col("_stop"))
    at_stop = F.col("skip") == F.col("_stop")
    per_poll = joined.groupBy(*POLL_KEY).agg(
        F.sum(F.when(kept, F.col("_n")).otherwise(F.lit(0))).alias("fetched"),
        F.coalesce(F.max(F.when(at_stop, F.col("_failed"))), F.lit(False)).alias("truncated"))
    return per_poll.select(*POLL_KEY, F.col("fetched").cast("long").alias("fetched"), "truncated")


def poll_counts(pages: DataFrame, scratch: str | None = None, measured: bool = True,
                rows: DataFrame | None = None) -> DataFrame:
    """Per poll: items fetched before the stop, and whether a failed page cut it short.

    Identical page rows count once. The per-page summary (no bodies) is written once
    and both the stops and the sums read it, so the pages are scanned and parsed once.
    ``rows`` reuses a :func:`page_rows` table already computed for the same pages.
    """
    summary = page_summary(pages, rows)
    if measured:
        summary = materialize(summary, "page-summary", scratch)
    return counts_from_summary(summary)


def failed_pages(pages: DataFrame) -> DataFrame:
    """Each failed page once, with why it failed and the status and error of such a row.

    When repeated rows of one page disagree, 'error' wins over 'malformed' over 'no_value'.
    """
    reason = F.col("reason")
    rank = F.when(reason == "error", 0).when(reason == "malformed", 1).otherwise(2)
    failed = (compute_once(pages.select(*POLL_KEY, "skip", "status", "error", "body"), reason=page_failure())
              .where(F.col("reason").isNotNull())
              .withColumn("_rank", rank))
    best = failed.groupBy(*POLL_KEY, "skip").agg(
        F.min_by(F.struct("reason", "status", "error"), "_rank").alias("_w"))
    return best.select(*POLL_KEY, "skip", "_w.reason", "_w.status", "_w.error")


def kept_pages(pages: DataFrame, measured: bool = True, scratch: str | None = None,
               rows: DataFrame | None = None) -> DataFrame:
    """Pages a poll job uses: identical rows once, and per poll only pages before its stop.

    One narrow pass over the pages (:func:`page_rows`) yields both small tables the job
    needs: each poll's stop and the pages that were landed more than once. With
    ``measured`` that pass is written once and the two tables are written from it, so
    the planner sizes them before joining. The pages are then read twice more: rows
    without a copy pass straight through, rows with a copy are de-duplicated exactly on
    all columns. ``rows`` reuses a :func:`page_rows` table already computed.
    """
    keys = [c for c in PAGE_COLUMNS if c != "body"]
    if rows is None:
        rows = page_rows(pages)
        if measured:
            rows = materialize(rows, "page-rows", scratch)
    stops = rows.where(F.col("_ends")).groupBy(*POLL_KEY).agg(F.min("skip").alias("_stop"))
    copies = (rows.groupBy(*keys, "_digest").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    if measured:
        stops = materialize(stops, "poll-stops", scratch)
        copies = materialize(copies, "page-copies", scratch)
    tagged = pages.select(*PAGE_COLUMNS).withColumn("_digest", F.sha2(F.col("body"), 256))
    trimmed = (tagged.join(stops, list(POLL_KEY), "left")
               .where(F.col("_stop").isNull() | (F.col("skip") < F.col("_stop"))).drop("_stop"))
    on = [trimmed[c].eqNullSafe(copies[c]) for c in keys + ["_digest"]]
    single = trimmed.join(copies, on, "left_anti")
    repeated = trimmed.join(copies, on, "left_semi").dropDuplicates()
    return single.unionByName(repeated).select(*PAGE_COLUMNS)


def kept_items(pages: DataFrame, minutes: int = 5, measured: bool = True, scratch: str | None = None,
               rows: DataFrame | None = None) -> DataFrame:
    """Items of a poll job: identical pages once, pages before each poll's stop, stamped."""
    return stamp_slot(unnest_pages(kept_pages(pages, measured, scratch, rows)), minutes)


def slot_coverage(pages: DataFrame, minutes: int = 5, scratch: str | None = None) -> DataFrame:
    """Per slot of the covered span: polls landed, distinct pages, items fetched, any truncation.

    The span runs from the first to the last polled slot; slots without a poll appear
    with zero polls, so a missing poll shows as a gap. Two polls stamped with the same
    slot (a late poll rounding onto the next one) show as two. Everything comes from one
    written per-page summary, so the pages are scanned and parsed once.
    """
    summary = materialize(page_summary(pages), "page-summary", scratch)
    counts = counts_from_summary(summary)
    per_poll = (summary.groupBy(*POLL_KEY).agg(F.countDistinct("skip").alias("_pages"))
                .join(counts, list(POLL_KEY)))
    per_slot = stamp_slot(per_poll, minutes).groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_polls"), F.sum("_pages").alias("n_pages"),
        F.sum("fetched").alias("fetched"), F.max(F.col("truncated").cast("int")).alias("_trunc"))
    # The grid restarts every hour, so the axis is built hour by hour; the last slot of an
    # hour may lie in the next one.
    epoch = F.unix_seconds(F.to_timestamp("dt"))
    bounds = per_slot.agg(F.min(epoch).alias("_lo"), F.max(epoch).alias("_hi"))
    hours = bounds.select("_lo", "_hi", F.explode(F.sequence(F.col("_lo") - F.pmod("_lo", F.lit(3600)) - 3600, F.col("_hi"), F.lit(3600))).alias("_h"))
    last = (59 * 2 + minutes) // (2 * minutes)
    steps = hours.select("_lo", "_hi", "_h", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("_k"))
    slots = steps.select("_lo", "_hi", (F.col("_h") + F.col("_k") * (minutes * 60)).alias("_s"))
    axis = slots.where(F.col("_s").between(F.col("_lo"), F.col("_hi"))).select(iso_utc_text(F.col("_s")).alias("dt")).distinct()
    return (axis.join(per_slot, "dt", "left")
            .select("dt", F.coalesce("n_polls", F.lit(0)).cast("long").alias("n_polls"),
                    F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
                    F.coalesce("fetched", F.lit(0)).cast("long").alias("fetched"),
                    F.coalesce(F.col("_trunc") == 1, F.lit(False)).alias("truncated")))
