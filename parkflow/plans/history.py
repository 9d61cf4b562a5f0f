"""History maintenance jobs over ``lot_history`` (rows with their file and its mtime)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkflow.operators import history as H
from parkflow.plans.defaults import DEFAULT_AS_OF, HISTORY_ZONE, RETENTION_HOURS
from parkflow.schemas import HISTORY_COLUMNS
from parkflow.session import fresh_dir
from parkflow.sinks.history import write_history
from parkflow.sources.history import read_history_table
from parkflow.tables import read_table


def _history_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lot_history", *HISTORY_COLUMNS, "file_path", "file_mtime")


def merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All retained snapshots as one table, duplicates kept."""
    return H.merge_history(read_table(spark, tables_dir, "lot_history", *HISTORY_COLUMNS))


def retained_rows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  hours: float = RETENTION_HOURS) -> DataFrame:
    """History rows whose files survive expiry by age at ``as_of``."""
    return H.retained_history(_history_files(spark, tables_dir), as_of, hours)


def expired_by_age(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   hours: float = RETENTION_HOURS) -> DataFrame:
    """Files older than the retention by modification time."""
    return H.expired_files(_history_files(spark, tables_dir), as_of, hours)


def expired_by_slot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                    hours: float = RETENTION_HOURS, tz: str = HISTORY_ZONE) -> DataFrame:
    """Files whose slot key is older than the retention."""
    return H.expired_files_by_slot(_history_files(spark, tables_dir), as_of, hours, tz)


def written_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append the history as headerless CSV by slot key and read it back by position."""
    cars = f"{out or fresh_dir(spark, 'history')}/cars"
    write_history(read_table(spark, tables_dir, "lot_history", *HISTORY_COLUMNS), cars)
    return read_history_table(spark, cars)
