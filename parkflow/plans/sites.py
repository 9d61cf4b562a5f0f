"""Reports on single sites from the history that keeps the lot type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkflow.operators import nearby, sites
from parkflow.plans.defaults import MIN_AVAILABLE
from parkflow.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lot_type_history", "dt", "id", "lotType", "availableLots")


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's free-space counts over all slots, for a small chart next to its marker."""
    return sites.site_series(_history(spark, tables_dir))


def unchanged_counts(spark: SparkSession, tables_dir: str, hours: float = 2) -> DataFrame:
    """Sites whose count has not changed for hours, a sign that their feed stopped updating."""
    return sites.stuck_sensors(_history(spark, tables_dir), hours)


def room_alerts(spark: SparkSession, tables_dir: str, n: int = MIN_AVAILABLE) -> DataFrame:
    """Each time a car park fills up or has room again."""
    return sites.room_changes(_history(spark, tables_dir), n)


def half_hour_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free spaces expected at each car park half an hour ahead, next to what came true."""
    return sites.forecast_counts(_history(spark, tables_dir))


def nearest_with_room(spark: SparkSession, tables_dir: str, n: int = MIN_AVAILABLE, k: int = 3) -> DataFrame:
    """Where to go instead: the nearest car parks with room for each one that is nearly full."""
    history = read_table(spark, tables_dir, "lot_type_history", "dt", "id", "lotType", "availableLots", "lat", "lon")
    return nearby.nearby_alternatives(history, n, k)


def busy_hours(spark: SparkSession, tables_dir: str, n: int = MIN_AVAILABLE) -> DataFrame:
    """When each car park is usually full, by weekday and hour, for drivers who plan a trip."""
    return sites.popular_times(_history(spark, tables_dir), n)
