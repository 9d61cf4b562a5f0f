"""Each site's counts over time: for charts, and to notice sensors that stopped reporting.

A series is a site and lot type; null is a lot type too. Rows whose dt is no slot text are
left out. A site may report several counts in a slot, so rows are first brought down to one
per series and slot: however many sections a site has, its series has one row per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions.text import leading_int
from parkflow.functions.time import local_wall_clock

SERIES = ("id", "lotType")
SLOT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def counts_by_slot(history: DataFrame) -> DataFrame:
    """Per series and slot, the distinct counts in ascending order; empty if none can be read."""
    slot = F.when(F.col("dt").rlike(SLOT_TEXT), F.try_to_timestamp("dt"))
    rows = history.select(*SERIES, slot.alias("slot"), leading_int("availableLots").cast("long").alias("count"))
    return (rows.where(F.col("slot").isNotNull()).groupBy(*SERIES, "slot")
            .agg(F.array_sort(F.collect_set("count")).alias("counts")))


def site_series(history: DataFrame) -> DataFrame:
    """The lowest and highest count of every series in every slot that occurs at all.

    A series without a count in a slot has nulls there, so that its chart shows the gap.
    """
    found = counts_by_slot(history)
    slots = found.agg(F.collect_set("slot")).scalar()
    every = found.select(*SERIES).distinct().select(*SERIES, F.explode(slots).alias("slot"))
    same = [every[c].eqNullSafe(found[c]) for c in (*SERIES, "slot")]
    return every.join(found, same, "left").select(
        *[every[c] for c in (*SERIES, "slot")], F.array_min("counts").alias("lowest"), F.array_max("counts").alias("highest"))


def stuck_sensors(history: DataFrame, hours: float = 2) -> DataFrame:
    """Stretches of at least ``hours`` in which a series reported the same counts in every slot.

    Slots without a count are skipped: a missing report does not end a stretch.
    """
    in_order = Window.partitionBy(*SERIES).orderBy("slot")
    states = counts_by_slot(history).where(F.size("counts") > 0)
    before = F.lag("counts").over(in_order)
    marked = states.withColumn("changed", F.when(before == F.col("counts"), 0).otherwise(1))
    runs = marked.withColumn("run", F.sum("changed").over(in_order)).groupBy(*SERIES, "run").agg(
        F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"), F.count("*").alias("slots"), F.first("counts").alias("counts"))
    long_enough = F.unix_seconds("last_slot") - F.unix_seconds("first_slot") >= int(hours * 3600)
    return runs.where(long_enough).select(*SERIES, "first_slot", "last_slot", "slots", "counts")


def room_changes(history: DataFrame, n: int = 20) -> DataFrame:
    """Each slot in which a series fills up (fewer than ``n`` free spaces) or has room again.

    Judged by the highest count of a slot against the latest earlier slot with a count, so
    late and repeated rows change nothing, and the first slot of a series is no change.
    """
    counts = counts_by_slot(history).where(F.size("counts") > 0).select(*SERIES, "slot", F.array_max("counts").alias("available"))
    states = counts.withColumn("has_room", F.col("available") >= n)
    before = F.lag("has_room").over(Window.partitionBy(*SERIES).orderBy("slot"))
    return states.withColumn("before", before).where("has_room <> before").select(*SERIES, "slot", "has_room", "available")


#: How much of the last hours' trend is carried on.
DAMPING = 0.5


def forecast_counts(history: DataFrame, ahead_minutes: int = 30, slot_minutes: int = 5) -> DataFrame:
    """What each series was expected to have in every slot, known ``ahead_minutes`` before.

    The forecast is the mean of the latest hour known by then, carried on by part of its
    change from the hour before; without counts in that hour, the latest count known.
    Slots after the last one are forecast as far ahead, with no actual count yet. A series
    has a row from the time on that a count of it is known.
    """
    found = counts_by_slot(history)
    spacing, ahead, hour = slot_minutes * 60, ahead_minutes * 60, 3600
    known = F.collect_set(F.unix_seconds("slot"))
    future = F.sequence(F.max(F.unix_seconds("slot")) + spacing, F.max(F.unix_seconds("slot")) + ahead, F.lit(spacing).cast("long"))
    slots = found.agg(F.concat(known, F.coalesce(future, F.array().cast("array<long>")))).scalar()
    every = found.select(*SERIES).distinct().select(*SERIES, F.explode(slots).alias("at"))
    counts = found.select(*SERIES, F.unix_seconds("slot").alias("at"), F.array_max("counts").alias("actual"))
    same = [every[c].eqNullSafe(counts[c]) for c in (*SERIES, "at")]
    rows = every.join(counts, same, "left").select(*[every[c] for c in (*SERIES, "at")], "actual")
    in_time = Window.partitionBy(*SERIES).orderBy("at")
    latest = F.last("actual", ignorenulls=True).over(in_time.rangeBetween(Window.unboundedPreceding, -ahead))
    last_hour = F.avg("actual").over(in_time.rangeBetween(spacing - ahead - hour, -ahead))
    hour_before = F.avg("actual").over(in_time.rangeBetween(spacing - ahead - 2 * hour, -ahead - hour))
    parts = rows.select("*", latest.alias("latest"), last_hour.alias("level"), hour_before.alias("earlier")).where("latest is not null")
    # From the middle of the last hour to the forecast slot, in hours.
    distance = (ahead + (hour - spacing) / 2) / hour
    trend = F.coalesce(F.col("level") - F.col("earlier"), F.lit(0.0)) * DAMPING * distance
    forecast = F.greatest(F.coalesce(F.col("level") + trend, F.col("latest").cast("double")), F.lit(0.0))
    return parts.select(*SERIES, F.timestamp_seconds("at").alias("slot"), "actual", forecast.alias("forecast"))


def popular_times(history: DataFrame, n: int = 20, tz: str = "Asia/Singapore") -> DataFrame:
    """Per series, weekday (1 is Monday) and hour in ``tz``: the typical count and how often it is below ``n``.

    A slot counts with its highest count; slots without one are skipped. ``typical`` is the exact
    median over all dates. A group keeps one entry per distinct count, however long the history is.
    """
    values = counts_by_slot(history).withColumn("value", F.array_max("counts")).where(F.col("value").isNotNull())
    local = local_wall_clock(F.unix_seconds("slot"), tz)
    hours = values.select(*SERIES, "value", (F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"))
    return hours.groupBy(*SERIES, "weekday", "hour").agg(
        F.count("*").alias("slots"), F.percentile("value", F.lit(0.5)).alias("typical"),
        F.avg((F.col("value") < n).cast("double")).alias("full_share"))
