"""The tables the map's jobs read: history, view requests and the colour stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkflow.functions.color import read_stops
from parkflow.schemas import HISTORY_COLUMNS
from parkflow.tables import read_table


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lot_history", *HISTORY_COLUMNS)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_requests")


def stops(spark: SparkSession, tables_dir: str):
    return read_stops(read_table(spark, tables_dir, "color_stops"))
