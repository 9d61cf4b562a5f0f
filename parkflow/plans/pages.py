"""Jobs over landed feed pages (table ``feed_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.functions.text import leading_int, location_token, text_or_empty
from parkflow.functions.time import directory_key, parse_instant
from parkflow.operators import pages as P
from parkflow.operators.geojson import feature_json
from parkflow.operators.messages import encode_messages, exclude_lot_types
from parkflow.plans.defaults import EXCLUDED_LOT_TYPES, HISTORY_ZONE, SLOT_MINUTES
from parkflow.session import fresh_dir
from parkflow.sinks.history import write_history
from parkflow.sources.history import read_history_table
from parkflow.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_pages", *P.PAGE_COLUMNS)


def trimmed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages before each poll's first failed or empty page; repeats kept."""
    return P.trim_pages(_pages(spark, tables_dir))


def unnested_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every page with a value array."""
    return P.unnest_pages(_pages(spark, tables_dir))


def poll_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items fetched per poll before its stop, and whether a failed page cut it short."""
    return P.poll_counts(_pages(spark, tables_dir))


def failed_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failed page request once, with the reason."""
    return P.failed_pages(_pages(spark, tables_dir))


def poll_slot_stamps(spark: SparkSession, tables_dir: str, minutes: int = SLOT_MINUTES) -> DataFrame:
    """The slot of every poll as UTC text."""
    return P.poll_slots(read_table(spark, tables_dir, "feed_pages", "feed", "poll_ts"), minutes)


def encoded_page_messages(spark: SparkSession, tables_dir: str, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Every item of every page, stamped, as a keyless six-field JSON message."""
    items = P.stamp_slot(P.unnest_pages(_pages(spark, tables_dir)), minutes)
    return encode_messages(items.select("dt", "id", "development", "location", "availableLots", "lotType"))


def _kept_readings(spark: SparkSession, tables_dir: str, minutes: int, types) -> DataFrame:
    return exclude_lot_types(P.kept_items(_pages(spark, tables_dir), minutes), types)


def history_from_pages(spark: SparkSession, tables_dir: str, out: str | None = None,
                       minutes: int = SLOT_MINUTES, types=EXCLUDED_LOT_TYPES,
                       tz: str = HISTORY_ZONE) -> DataFrame:
    """Backfill the CSV history straight from landed pages, and read it back."""
    readings = _kept_readings(spark, tables_dir, minutes, types)
    history = readings.select(
        "dt", "id", "development", "availableLots",
        location_token("location", 0).alias("lat"), location_token("location", 1).alias("lon"),
        directory_key(parse_instant("dt"), tz).alias("_dt"))
    cars = f"{out or fresh_dir(spark, 'history-from-pages')}/cars"
    write_history(history, cars)
    return read_history_table(spark, cars)


def features_from_pages(spark: SparkSession, tables_dir: str, minutes: int = SLOT_MINUTES,
                        types=EXCLUDED_LOT_TYPES) -> DataFrame:
    """End to end from pages to one GeoJSON feature per surviving item."""
    readings = _kept_readings(spark, tables_dir, minutes, types)
    lat = text_or_empty(location_token("location", 0))
    lon = text_or_empty(location_token("location", 1))
    available = leading_int("availableLots")
    return readings.select(
        F.col("dt").alias("properties_dt"),
        text_or_empty("id").alias("properties_id"),
        text_or_empty("development").alias("properties_development"),
        available.alias("available"), lat.alias("lat"), lon.alias("lon"),
        feature_json(F.col("dt"), F.col("id"), F.col("development"), available, lon, lat).alias("feature"))


def poll_job_messages(spark: SparkSession, tables_dir: str, minutes: int = SLOT_MINUTES) -> DataFrame:
    """The poll job over all landed pages at once: one stamped message per kept item."""
    items = P.kept_items(_pages(spark, tables_dir), minutes)
    return encode_messages(items.select("feed", "poll_ts", "dt", "id", "development", "location",
                                        "availableLots", "lotType")).drop("key")


def coverage_by_slot(spark: SparkSession, tables_dir: str, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Polls, pages and items per slot of the covered span; gaps show missing polls."""
    return P.slot_coverage(_pages(spark, tables_dir), minutes)
