"""The map as tiles: car parks close together are merged into one marker, at every zoom level.

At zoom z the square web map (spherical Mercator) is 2^z tiles wide and high, and each tile has 32 by
32 cells. A cell with a car park gets one marker, so a tile never has more than 1024 of
them, however many car parks there are. Cells halve from one level to the next, so places are
counted once, in the finest cells, and those are summed up for the other levels.
"""

from __future__ import annotations

from math import pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.time import iso_utc_text
from parkflow.operators.geojson import COLLECTION_HEAD, COLLECTION_TAIL
from parkflow.operators.nearby import places

#: Cells along the side of a tile, as a power of two.
TILE_BITS = 5
CELL = ("slot", "zoom", "x", "y")


def map_markers(history: DataFrame, zooms=range(8, 15), n: int = 20) -> DataFrame:
    """One row per slot, zoom level and cell with a car park: slot, zoom, x, y and what is there.

    ``x`` counts cells eastward and ``y`` southward from the map's north-west corner. ``places`` is the number
    of places, ``available`` their free spaces, ``with_room`` how many have at least ``n``, and lat and lon are
    their means. A place is a distinct site, lot type and location text; its count is the highest of its rows. Rows
    without a slot, a count or plain decimal coordinates on the map are left out.
    """
    finest = max(zooms)
    cells = 1 << (finest + TILE_BITS)
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    found = places(history).select("slot", "count", lat.alias("lat"), lon.alias("lon")).where("abs(lat) < 90 and abs(lon) <= 180")
    south = 0.5 - F.asinh(F.tan(F.radians("lat"))) / (2 * pi)
    found = found.withColumns({"x": F.floor((F.col("lon") + 180) / 360 * cells), "y": F.floor(south * cells)})
    found = found.where(F.col("x").between(0, cells - 1) & F.col("y").between(0, cells - 1))
    fine = found.groupBy("slot", "x", "y").agg(
        F.count("*").alias("places"), F.sum("count").alias("available"), F.count_if(F.col("count") >= n).alias("with_room"),
        F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    levels = F.array(*[F.struct(F.lit(zoom).alias("zoom"), F.shiftright("x", finest - zoom).alias("x"), F.shiftright("y", finest - zoom).alias("y"))
                       for zoom in zooms])
    sums = ("places", "available", "with_room", "lat", "lon")
    every = fine.select("slot", F.inline(levels), *sums).groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in sums])
    return every.select(*CELL, *sums[:3], *[(F.col(c) / F.col("places")).alias(c) for c in sums[3:]])


def tile_documents(markers: DataFrame) -> DataFrame:
    """One GeoJSON document per tile with markers, and the path to publish it at: path, document.

    The path is ``SLOT/ZOOM/X/Y.geojson``, with the slot written as yyyyMMddTHHmmssZ and X and Y counting tiles.
    """
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.struct("places", "available", "with_room").alias("properties"),
        F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")).alias("geometry")))
    folder = F.regexp_replace(iso_utc_text(F.unix_seconds("slot")), "[-:]", "")
    path = F.concat(F.concat_ws("/", folder, "zoom", F.shiftright("x", TILE_BITS), F.shiftright("y", TILE_BITS)), F.lit(".geojson"))
    tiles = markers.groupBy(path.alias("path")).agg(F.array_sort(F.collect_list(F.struct("y", "x", feature.alias("feature")))).alias("features"))
    return tiles.select("path", F.concat(F.lit(COLLECTION_HEAD), F.array_join("features.feature", ","), F.lit(COLLECTION_TAIL)).alias("document"))
