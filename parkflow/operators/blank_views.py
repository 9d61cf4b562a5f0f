"""Map views that had nothing to show, and what they could have shown instead.

The newest earlier slot with a suitable count may lie far back, and comparing each view with all
slots before its own would grow with their product. So counts are summarised by hour, day and
longer spans too. A view first looks through its own hour, then through the hours before
it on the same day, and so on, and where it finds a span with a suitable count it goes down
again to the newest slot in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.functions.text import leading_int
from parkflow.functions.time import iso_utc_text
from parkflow.operators.common import materialize
from parkflow.operators.sites import SLOT_TEXT

#: Lengths of the spans in seconds: a slot, an hour, a day and a hundred days. Each is a multiple of the one before.
SPANS = (1, 3600, 86400, 8640000)
#: Stands for no upper bound.
ANY_COUNT = (1 << 63) - 1
#: More than twice the number of any span.
LEVEL = 1 << 42
VIEW = ("request_id", "second", "low", "high", "requested_at")


def spans(second: Column) -> Column:
    """For each length of span, the number of the one that holds a second, and of the next longer one around it."""
    numbers = [F.floor(second / length) for length in SPANS] + [F.lit(0).cast("long")]
    return F.inline(F.array(*[F.struct(F.lit(i).alias("level"), numbers[i].alias("span"), numbers[i + 1].alias("around")) for i in range(len(SPANS))]))


def arrivals(history: DataFrame) -> DataFrame:
    """When each free-space count first arrived in each span: level, span, around, available, arrived.

    ``history`` has file_path and file_mtime. The rows of a file arrive together, at the newest time among them.
    """
    files = history.groupBy("file_path").agg(F.max("file_mtime").alias("arrived"))
    second = F.when(F.col("dt").rlike(SLOT_TEXT), F.unix_seconds(F.try_to_timestamp("dt")))
    rows = history.select("file_path", second.alias("second"), leading_int("availableLots").alias("available"))
    rows = rows.where(F.col("second").isNotNull() & F.col("available").isNotNull()).distinct().join(files, "file_path")
    slots = rows.groupBy("second", "available").agg(F.min("arrived").alias("arrived"))
    return (slots.select(spans(F.col("second")), "available", "arrived")
            .groupBy("level", "span", "around", "available").agg(F.min("arrived").alias("arrived")))


def blank_views(history: DataFrame, requests: DataFrame, cap: int = 200) -> DataFrame:
    """Requests without a suitable row at their slot by the time they were made.

    A row is suitable from the request's least count on, up to ``cap`` if large car parks are hidden.
    ``filled_at`` is when the first such row arrived later, if ever, and ``instead`` the newest earlier
    slot that had one in time. A request without a least count is always blank.
    """
    known = materialize(arrivals(history), "arrivals")
    views = requests.select(
        "request_id", F.floor(F.col("slot_ms") / 1000).alias("second"), F.col("min_available").cast("long").alias("low"),
        F.when(F.col("hide_large"), F.lit(cap)).otherwise(F.lit(ANY_COUNT)).alias("high"), "requested_at")
    suitable = F.col("available").between(F.col("low"), F.col("high"))
    # Many people ask for the same view, so each is looked up once.
    asked = ["second", "low", "high"]
    filled = (views.select(*asked).distinct().join(known.where("level = 0").withColumnRenamed("span", "second"), "second")
              .where(suitable).groupBy(*asked).agg(F.min("arrived").alias("filled_at")))
    blank = materialize(views.join(filled, asked, "left").where("filled_at is null or filled_at > requested_at"), "blank-views")

    # Views have few different bounds, so each span is summed up for them first: when it had its first suitable count.
    bounds = blank.select("low", "high").distinct()
    first = materialize(known.join(F.broadcast(bounds), suitable).groupBy("level", "span", "around", "low", "high")
                        .agg(F.min("arrived").alias("arrived")), "first-arrivals")
    in_time = F.col("arrived") <= F.col("requested_at")
    own = blank.select(*VIEW, spans(F.col("second"))).withColumnRenamed("span", "own")
    # The lowest level, and there the newest span, in one number.
    newest = F.min(F.col("level") * LEVEL - F.col("span")).alias("found")
    found = own.join(first, ["level", "around", "low", "high"]).where(in_time & (F.col("span") < F.col("own"))).groupBy(*VIEW).agg(newest)
    level = F.floor((F.col("found") + LEVEL // 2) / LEVEL)
    found = found.select(*VIEW, level.alias("level"), (level * LEVEL - F.col("found")).alias("span"))
    for level in range(len(SPANS) - 1, 0, -1):
        found = materialize(found, "earlier-spans")
        within = first.where(F.col("level") == level - 1).select("span", "around", "low", "high", "arrived")
        down = found.where(F.col("level") == level).withColumnRenamed("span", "around").drop("level").join(within, ["around", "low", "high"]).where(in_time)
        down = down.groupBy(*VIEW).agg(F.max("span").alias("span")).select(*VIEW, F.lit(level - 1).alias("level"), "span")
        found = found.where(F.col("level") < level).unionByName(down)
    instead = found.select("request_id", iso_utc_text("span").alias("instead"))
    return blank.join(instead, "request_id", "left").select("request_id", iso_utc_text("second").alias("slot"), "filled_at", "instead")
