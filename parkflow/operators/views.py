"""The map's queries over the history: a slot, a count range, colours, the time slider.

``available`` is the leading integer of ``availableLots``; both count bounds are
inclusive and a null count never matches. A slot is matched by its UTC text exactly
(``yyyy-MM-ddTHH:mm:ssZ``), so a slot without rows gives no rows.
"""

from __future__ import annotations

import datetime as _dt
import zoneinfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions.color import DEFAULT_STOPS, color_of
from parkflow.functions.text import leading_int
from parkflow.functions.time import floor_epoch, iso_utc_text, known_zone_names, local_wall_clock

#: Requests for the same view that travel as one row.
REQUESTS_TOGETHER = 1000
VIEW_COLUMNS = ("dt", "id", "development", "available", "lat", "lon")


def slot_seconds(slot) -> int:
    """Epoch seconds of a slot given as datetime (naive means UTC), ISO text or epoch seconds."""
    if isinstance(slot, (int, float)):
        return int(slot)
    if isinstance(slot, str):
        slot = _dt.datetime.fromisoformat(slot.replace("Z", "+00:00"))
    if slot.tzinfo is None:
        slot = slot.replace(tzinfo=_dt.timezone.utc)
    return int(slot.timestamp())


def slot_text(slot) -> str:
    """A slot's UTC text ``yyyy-MM-ddTHH:mm:ssZ``."""
    t = _dt.datetime.fromtimestamp(slot_seconds(slot), tz=_dt.timezone.utc)
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def with_available(history: DataFrame) -> DataFrame:
    return history.withColumn("available", leading_int("availableLots"))


def at_slot(history: DataFrame, slot, prune_tz: str | None = None) -> DataFrame:
    """History rows whose dt is exactly the slot's UTC text; repeats kept.

    For history stored by this library (``_dt`` derived from ``dt``), pass ``prune_tz``
    to add the matching directory predicate so the scan reads one partition, plus the
    partition of rows that have no key.
    """
    text = slot_text(slot)
    cond = F.col("dt") == F.lit(text)
    if prune_tz:
        local = _dt.datetime.fromtimestamp(slot_seconds(slot), tz=zoneinfo.ZoneInfo(prune_tz))
        key = local.strftime("%Y%m%d_%H%M")
        cond = cond & ((F.col("_dt") == F.lit(key)) | F.col("_dt").isNull())
    return history.where(cond)


def count_range(available, n: int | None = 20, cap: int | None = 200):
    cond = F.lit(True)
    if n is not None:
        cond = cond & (available >= F.lit(n))
    if cap is not None:
        cond = cond & (available <= F.lit(cap))
    return available.isNotNull() & cond


def min_available(history: DataFrame, n: int = 20) -> DataFrame:
    """Rows with at least ``n`` free spaces."""
    return with_available(history).where(count_range(F.col("available"), n, None)).select(*VIEW_COLUMNS)


def hide_large(history: DataFrame, cap: int = 200) -> DataFrame:
    """Rows with at most ``cap`` free spaces (exactly ``cap`` is kept)."""
    return with_available(history).where(count_range(F.col("available"), None, cap)).select(*VIEW_COLUMNS)


def availability_view(history: DataFrame, slot, n: int = 20, cap: int | None = 200,
                      prune_tz: str | None = None) -> DataFrame:
    """Car parks with between ``n`` and ``cap`` free spaces at one slot, and where they are."""
    return (at_slot(history, slot, prune_tz).transform(with_available)
            .where(count_range(F.col("available"), n, cap)).select(*VIEW_COLUMNS))


def color_scale(history: DataFrame, stops=DEFAULT_STOPS) -> DataFrame:
    """Each row's count and its colour on the scale."""
    return (with_available(history).withColumn("color", color_of("available", stops))
            .select("dt", "id", "available", "color"))


def request_slot_text(slot_ms: str = "slot_ms"):
    """A request's slot: epoch milliseconds with the milliseconds dropped, as UTC text."""
    return iso_utc_text(F.floor(F.col(slot_ms) / 1000))


def slot_axis(requests: DataFrame, step_minutes: int = 5, span_hours: int = 2) -> DataFrame:
    """Per request, the selectable slots: "now" floored to the step and those of the span before."""
    n = span_hours * 60 // step_minutes
    end = floor_epoch(F.unix_seconds(F.col("requested_at")), step_minutes)
    axis = requests.select("request_id", end.alias("_end"),
                           F.explode(F.sequence(F.lit(0), F.lit(n))).alias("_k"))
    s = F.col("_end") - F.col("_k") * (step_minutes * 60)
    return axis.select("request_id", F.timestamp_seconds(s).alias("slot"),
                       (s * 1000).alias("slot_ms"), iso_utc_text(s).alias("dt"))


def slot_labels(requests: DataFrame) -> DataFrame:
    """Calendar and clock labels of each request's slot in the request's time zone.

    A null or unknown zone gives null labels. Fields come from the local wall clock as
    TIMESTAMP_NTZ, so the session zone does not shift them.
    """
    tz = F.col("tz")
    known = tz.isin(known_zone_names())
    local = F.when(known, local_wall_clock(F.floor(F.col("slot_ms") / 1000), F.coalesce(tz, F.lit("UTC"))))
    day = local.cast("date")
    hour = F.hour(local)
    return requests.select(
        "request_id",
        F.date_format(day, "EEE").alias("weekday"),
        F.dayofmonth(local).cast("string").alias("day"),
        F.date_format(day, "MMMM").alias("month"),
        F.lpad((F.pmod(hour + 11, F.lit(12)) + 1).cast("string"), 2, "0").alias("hour"),
        F.lpad(F.minute(local).cast("string"), 2, "0").alias("minute"),
        F.when(local.isNotNull(), F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))).alias("ampm"))


def _request_bounds(requests: DataFrame, cap: int) -> DataFrame:
    return requests.select("request_id", request_slot_text().alias("dt"), "min_available",
                           F.when(F.col("hide_large"), F.lit(cap)).alias("_cap"))


def serve_map_views(history: DataFrame, requests: DataFrame, stops=DEFAULT_STOPS, cap: int = 200) -> DataFrame:
    """Per request, the history rows at its slot within its count range, coloured for the map.

    Count and colour are computed once per history row before the join on the slot text. Many
    requests ask for the same view, so each distinct view is matched once and its rows
    are then given to all who asked for it. That makes far more rows than the history has, so the
    history is dealt out over all cores first.
    """
    rows = (with_available(history).where(F.col("available").isNotNull() & F.col("dt").isNotNull())
            .withColumn("color", color_of("available", stops))
            .select(*VIEW_COLUMNS, "color"))
    asks = _request_bounds(requests, cap).where(F.col("min_available").isNotNull())
    view = ["dt", "min_available", "_cap"]
    part = F.floor(F.row_number().over(Window.partitionBy(*view).orderBy("request_id")) / REQUESTS_TOGETHER)
    asks = asks.withColumn("_part", part).groupBy(*view, "_part").agg(F.collect_list("request_id").alias("_requests"))
    joined = rows.repartition(4 * history.sparkSession.sparkContext.defaultParallelism).join(asks, "dt").where(
        (F.col("available") >= F.col("min_available"))
        & (F.col("_cap").isNull() | (F.col("available") <= F.col("_cap"))))
    return joined.select(F.explode("_requests").alias("request_id"), *VIEW_COLUMNS, "color")


def view_sizes(history: DataFrame, requests: DataFrame, cap: int = 200) -> DataFrame:
    """Per request, how many history rows its map would show (0 when none).

    Never builds request x row pairs: history is first reduced to a count per
    (slot, available), the distinct (slot, minimum, cap) asks are matched against that
    histogram, and the sums are joined back to the requests.
    """
    hist = (with_available(history).where(F.col("available").isNotNull() & F.col("dt").isNotNull())
            .groupBy("dt", "available").agg(F.count(F.lit(1)).alias("_rows")))
    reqs = _request_bounds(requests, cap)
    asks = reqs.select("dt", "min_available", "_cap").where(F.col("min_available").isNotNull()).distinct()
    sizes = (asks.join(hist, "dt")
             .where((F.col("available") >= F.col("min_available"))
                    & (F.col("_cap").isNull() | (F.col("available") <= F.col("_cap"))))
             .groupBy("dt", "min_available", "_cap").agg(F.sum("_rows").alias("_n"))
             .select(F.col("dt").alias("_s_dt"), F.col("min_available").alias("_s_min"),
                     F.col("_cap").alias("_s_cap"), "_n"))
    joined = reqs.join(sizes, (F.col("dt") == F.col("_s_dt"))
                       & (F.col("min_available") == F.col("_s_min"))
                       & F.col("_cap").eqNullSafe(F.col("_s_cap")), "left")
    return joined.select("request_id", F.coalesce("_n", F.lit(0)).cast("long").alias("n_rows"))


def view_counts_by_slot(history: DataFrame, as_of, n: int = 20, cap: int = 200,
                        step_minutes: int = 5, slots: int = 25) -> DataFrame:
    """For each slot of the time slider ending at ``as_of``, rows and sites the default view shows."""
    end = slot_seconds(as_of)
    end -= end % (step_minutes * 60)
    texts = [slot_text(end - k * step_minutes * 60) for k in range(slots)]
    axis = history.sparkSession.createDataFrame([(t,) for t in texts], "dt string")
    counts = (with_available(history)
              .where(F.col("dt").isin(texts) & count_range(F.col("available"), n, cap))
              .groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_sites")))
    return (axis.join(counts, "dt", "left")
            .select("dt", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_sites", F.lit(0)).cast("long").alias("n_sites")))


def slot_totals(history: DataFrame) -> DataFrame:
    """Per slot (dt, as stored): rows, distinct sites, total free spaces, unreadable counts.

    A city-wide fullness curve for the slider and a data-quality signal: ``n_unreadable``
    counts rows whose count text has no leading integer. A partial aggregation.
    """
    rows = with_available(history)
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_sites"),
        F.coalesce(F.sum("available"), F.lit(0)).cast("long").alias("total_available"),
        F.sum(F.col("available").isNull().cast("long")).alias("n_unreadable"))
