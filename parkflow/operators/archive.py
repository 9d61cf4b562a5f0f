"""Keeping expiring history for good: a typed archive by day.

Archiving has three steps: write the lines of expired files to the archive, commit by listing
these files in the archive's manifest, and only then hand the files over for removal. A run
that stops in between leaves either lines that nobody reads, as their batch was never
committed, or committed files that the next run hands over again without archiving them twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.functions.text import leading_int
from parkflow.functions.time import ntz_epoch_seconds
from parkflow.operators.history import expired_files
from parkflow.session import storage
from parkflow.sources.history import history_files, scan_history

ARCHIVE_COLUMNS = ("day", "slot", "dt", "id", "development", "availableLots", "available", "lat", "lon")
MANIFEST = "file_path string, file_mtime timestamp, batch string"

CLOCK = r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])"
#: Slots as the ingest writes them, in UTC, and as imported files have them, in local time.
UTC_SLOT = rf"^([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})T{CLOCK}Z\z"
LOCAL_SLOT = rf"^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{2}}) {CLOCK}\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def wall_clock(text: Column, pattern: str, order: tuple[int, int, int], century: int = 0) -> Column:
    """A TIMESTAMP_NTZ from text; null if it doesn't match or names no day."""
    year, month, day, hour, minute, second = (F.regexp_extract(text, pattern, i).try_cast("int") for i in (*order, 4, 5, 6))
    return F.try_make_timestamp_ntz(year + century, month, day, hour, minute, second)


def typed_readings(history: DataFrame, tz: str = "Asia/Singapore") -> DataFrame:
    """History rows with ``slot`` and its ``day`` in ``tz``, the count and the coordinates as values.

    The text columns stay as they are, and what can't be read is null. ``dt`` is UTC text such as
    2024-03-10T05:00:00Z or local text such as 10/03/24 13:00:00.
    """
    dt, zone, utc = F.col("dt"), F.lit(tz), F.lit("UTC")
    instant = F.coalesce(wall_clock(dt, UTC_SLOT, (1, 2, 3)), F.convert_timezone(zone, utc, wall_clock(dt, LOCAL_SLOT, (3, 2, 1), 2000)))

    def number(column):
        return F.when(F.col(column).rlike(PLAIN_DECIMAL), F.col(column).try_cast("double"))

    return history.withColumns({
        "slot": F.timestamp_seconds(ntz_epoch_seconds(instant)), "day": F.convert_timezone(utc, zone, instant).cast("date"),
        "available": leading_int("availableLots"), "lat": number("lat"), "lon": number("lon")})


def manifest(spark: SparkSession, archive: str) -> DataFrame:
    """The files whose lines are in the archive, with the batch that holds them."""
    path = f"{archive}/manifest"
    filesystem, target = storage(spark, path)
    return spark.read.schema(MANIFEST).parquet(path) if filesystem.exists(target) else spark.createDataFrame([], MANIFEST)


def archive_history(spark: SparkSession, root: str, archive: str, as_of, hours: float = 3, tz: str = "Asia/Singapore",
                    on_archived: Callable[[DataFrame], None] | None = None) -> None:
    """Archive the history files under ``root`` that were modified more than ``hours`` before ``as_of``.

    ``on_archived`` gets file_path and file_mtime of the files that are safe in the archive and still
    under ``root``, those of earlier runs that stopped too soon included; removing them is up to it.
    """
    batch, key = uuid.uuid4().hex, ["file_path", "file_mtime"]
    new = expired_files(history_files(spark, root), as_of, hours).join(manifest(spark, archive), key, "left_anti")
    # One listing decides what this run archives, whatever arrives meanwhile.
    new.withColumn("batch", F.lit(batch)).write.parquet(f"{archive}/chosen/{batch}")
    chosen = spark.read.schema(MANIFEST).parquet(f"{archive}/chosen/{batch}")
    if not chosen.isEmpty():
        lines = typed_readings(scan_history(spark, root, with_file=True, ignore_missing=False).join(chosen, key, "left_semi"), tz)
        (lines.select(*ARCHIVE_COLUMNS).withColumn("batch", F.lit(batch)).hint("rebalance", "day")
         .write.mode("append").partitionBy("day", "batch").parquet(f"{archive}/readings"))
        # One file, so that the batch is committed as a whole or not at all.
        chosen.coalesce(1).write.mode("append").parquet(f"{archive}/manifest")
    if on_archived is not None:
        on_archived(history_files(spark, root).join(manifest(spark, archive), key, "left_semi").select(*key))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived readings, each once; batches that were never committed are left out."""
    schema = ("slot timestamp, dt string, id string, development string, availableLots string, available long, lat double, lon double, "
              "day date, batch string")
    filesystem, target = storage(spark, f"{archive}/readings")
    rows = spark.read.schema(schema).parquet(f"{archive}/readings") if filesystem.exists(target) else spark.createDataFrame([], schema)
    return rows.join(manifest(spark, archive).select("batch").distinct(), "batch", "left_semi").select(*ARCHIVE_COLUMNS)
