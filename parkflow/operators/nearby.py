"""The nearest car parks with room, for each one that is nearly full.

Comparing all car parks of a slot with each other would grow with the square of their number.
Instead, the earth is laid out in square cells, and a car park is compared with those in its own
cell and the eight around it. Whoever finds enough of them nearer than the edge of these
cells is done; the others try again with cells of twice the width. The denser car parks lie, the
finer are the cells at first, so that each is compared with a few others only.
"""

from __future__ import annotations

from math import log, radians

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions.text import leading_int
from parkflow.operators.archive import PLAIN_DECIMAL
from parkflow.operators.common import materialize
from parkflow.operators.sites import SLOT_TEXT

EARTH_KM = 6371.0
#: Cells of 360 degrees halved so many times are about a kilometre wide, and the finest ones a few metres.
KILOMETRE, FINEST = 15, 23
PLACE = ("slot", "id", "lot", "lat", "lon")


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The great-circle distance between two points in radians."""
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_KM)


def places(history: DataFrame) -> DataFrame:
    """One row per slot, site, lot type and location text, with its highest count and its point in radians."""
    slot = F.when(F.col("dt").rlike(SLOT_TEXT), F.try_to_timestamp("dt"))
    plain = F.col("lat").rlike(PLAIN_DECIMAL) & F.col("lon").rlike(PLAIN_DECIMAL)
    # A lot type of its own for null, so that rows can be joined on it.
    lot = F.coalesce(F.concat(F.lit("="), F.col("lotType")), F.lit(""))
    rows = history.where(plain).select(slot.alias("slot"), "id", lot.alias("lot"), "lat", "lon", leading_int("availableLots").alias("count"))
    return (rows.where(F.col("slot").isNotNull() & F.col("count").isNotNull()).groupBy(*PLACE).agg(F.max("count").alias("count"))
            .withColumns({"y": F.radians(F.col("lat").cast("double")), "x": F.radians(F.col("lon").cast("double"))}))


def with_cell(df: DataFrame, halvings: int) -> DataFrame:
    """Add the row and column of each point's cell, and how far its neighbours reach at least, in kilometres."""
    columns, width = 1 << halvings, radians(360 / (1 << halvings))
    # Latitudes beyond the poles go on down the other side.
    y, x = F.asin(F.sin("y")), F.atan2(F.cos("y") * F.sin("x"), F.cos("y") * F.cos("x"))
    reach = F.least(F.lit(width), F.asin(F.abs(F.cos("y")) * F.sin(F.lit(min(width, radians(90)))))) * (EARTH_KM * (1 - 1e-9))
    return df.withColumns({"row": F.floor((y + radians(90)) / width), "column": F.pmod(F.floor((x + radians(180)) / width), F.lit(columns)),
                           "reach": reach if halvings else F.lit(float("inf"))})


def first_halvings(room: DataFrame, k: int) -> int:
    """How fine cells can be so that, around most places, a cell still holds about ``k`` others."""
    cells = with_cell(room, KILOMETRE).groupBy("slot", "lot", "row", "column").agg(F.count("*").cast("double").alias("n"))
    crowd = cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 1.0
    return min(FINEST, KILOMETRE + max(0, round(log(crowd / k, 4))))


def nearby_alternatives(history: DataFrame, n: int = 20, k: int = 3) -> DataFrame:
    """For each place with fewer than ``n`` free spaces, the ``k`` nearest with at least ``n`` at the same time.

    Alternatives have the same slot and lot type but another id; null is a lot type too. A place is a distinct
    location text of a site, and its count the highest of its rows. Rows without a slot, a count
    or plain decimal coordinates are left out. Equal distances are ranked by id, then by location text.
    """
    known = materialize(places(history), "places")
    room = known.where(F.col("count") >= n)
    total = room.groupBy("slot", "lot").agg(F.count("*").alias("total"))
    own = room.groupBy("slot", "lot", "id").agg(F.count("*").alias("own"))
    # How many alternatives there are at all; a place without any needs no search.
    open_ones = (known.where(F.col("count") < n).drop("count").join(total, ["slot", "lot"]).join(own, ["slot", "lot", "id"], "left")
                 .withColumn("others", F.col("total") - F.coalesce("own", F.lit(0))).where("others > 0").drop("total", "own"))
    others = room.select("slot", "lot", F.col("id").alias("other_id"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
                         F.col("count").alias("other_available"), "y", "x")
    by_distance = Window.partitionBy(*PLACE).orderBy("distance_km", "other_id", "other_lat", "other_lon")
    found, open_ones = None, materialize(open_ones, "nearly-full")
    for halvings in range(first_halvings(room, k), -1, -1):
        around = with_cell(open_ones, halvings)
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        around = around.withColumn("row", F.explode(F.transform(steps, lambda s: F.col("row") + s)))
        around = around.withColumn("column", F.explode(F.array_distinct(F.transform(steps, lambda s: F.pmod(F.col("column") + s, F.lit(1 << halvings))))))
        cells = with_cell(others, halvings).drop("reach").withColumnsRenamed({"y": "other_y", "x": "other_x"})
        met = around.join(cells, ["slot", "lot", "row", "column"]).where("id <> other_id")
        met = met.withColumn("distance_km", distance_km(F.col("y"), F.col("x"), F.col("other_y"), F.col("other_x")))
        # The rank alone, so that Spark drops farther ones before it shuffles them.
        ranked = met.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
        # The last one asked for must be within reach, or all there are must have been met.
        every = Window.partitionBy(*PLACE)
        last = F.max(F.when(F.col("rank") == k, F.col("distance_km"))).over(every)
        settled = ranked.withColumns({"last": last, "met": F.max("rank").over(every)}).where("met = others or last <= reach")
        settled = materialize(settled.select(*PLACE, "rank", "other_id", "other_available", "distance_km"), "nearest")
        found = settled if found is None else found.unionByName(settled)
        open_ones = materialize(open_ones.join(settled.where("rank = 1").select(*PLACE), list(PLACE), "left_anti"), "nearly-full")
        if open_ones.isEmpty():
            break
    return found.select("slot", "id", F.when(F.col("lot") != "", F.substr("lot", F.lit(2))).alias("lotType"), "lat", "lon",
                        "rank", "other_id", "other_available", "distance_km")
