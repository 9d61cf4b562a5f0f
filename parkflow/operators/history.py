"""History maintenance: merging snapshots and choosing what to expire.

Retention is judged by file modification time by default, as a file-age sweep does;
:func:`expired_files_by_slot` judges by the slot key in the directory name instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.time import directory_key_epoch
from parkflow.operators.views import slot_seconds
from parkflow.schemas import HISTORY_COLUMNS


def merge_history(*histories: DataFrame) -> DataFrame:
    """UNION ALL of history snapshots: every row of every input, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), [h.select(*HISTORY_COLUMNS) for h in histories])


def _bound(as_of, hours: float):
    return F.timestamp_seconds(F.lit(slot_seconds(as_of) - int(hours * 3600)))


def retained_history(history: DataFrame, as_of, hours: float = 3) -> DataFrame:
    """Rows whose file is at most ``hours`` old at ``as_of`` (mtime at or after the bound)."""
    return history.where(F.col("file_mtime") >= _bound(as_of, hours)).select(*HISTORY_COLUMNS)


def expired_files(history: DataFrame, as_of, hours: float = 3) -> DataFrame:
    """Distinct files modified strictly before ``as_of`` minus ``hours``: file_path, file_mtime."""
    files = history.groupBy("file_path").agg(F.max("file_mtime").alias("file_mtime"))
    return files.where(F.col("file_mtime") < _bound(as_of, hours))


def expired_files_by_slot(history: DataFrame, as_of, hours: float = 3, tz: str = "Asia/Singapore") -> DataFrame:
    """Distinct files whose slot key, read as local time in ``tz``, is before the bound.

    A file without a key is never listed; file age does not matter.
    """
    bound = slot_seconds(as_of) - int(hours * 3600)
    files = history.where(F.col("_dt").isNotNull()).select("file_path", "_dt").distinct()
    return files.where(directory_key_epoch("_dt", tz) < F.lit(bound))


WHITE_SPACE = " \t\n\x0b\f\r"


def compare_with_log(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings that occur a different number of times in the message log and in the history.

    A missing reading has more in ``in_log``, a surplus one more in ``in_history``, and an
    altered one shows as one of each. Slot keys are not compared. Surrounding white space
    and the difference between empty and null are lost in CSV, so they do not count.
    Each side is counted before rows travel, so a reading sent very often is no burden.
    """
    readings = HISTORY_COLUMNS[:-1]

    def side(rows: DataFrame, in_log: int) -> DataFrame:
        text = [F.nullif(F.btrim(F.col(c), F.lit(WHITE_SPACE)), F.lit("")).alias(c) for c in readings]
        return rows.select(*text, F.lit(in_log).alias("log"), F.lit(1 - in_log).alias("history"))

    both = side(expected, 1).unionByName(side(stored, 0))
    return both.groupBy(*readings).agg(F.sum("log").alias("in_log"), F.sum("history").alias("in_history")).where("in_log <> in_history")
