"""CSV history: write and read back, recursive scans, expiry listings."""

import datetime as dt
import os

from pyspark.sql import functions as F

from parkflow.operators.history import expired_files, expired_files_by_slot, merge_history, retained_history

UTC = dt.timezone.utc
HISTORY_DDL = "dt string, id string, development string, availableLots string, lat string, lon string, _dt string"


def _at(h, m):
    return dt.datetime(2024, 3, 10, h, m, tzinfo=UTC)


def _files(spark):
    t = _at
    rows = [("old-file", "20240310_1000", t(2, 5)),      # slot 02:00 UTC, written then
            ("old-slot-new-file", "20240310_1000", t(11, 0)),
            ("new-file", "20240310_1900", t(11, 5)),
            ("imported", None, t(1, 0)),
            ("at-bound", "20240310_1700", t(9, 0))]
    return spark.createDataFrame(
        [("d", "i", "n", "1", "1", "1", key, path, mtime) for path, key, mtime in rows],
        HISTORY_DDL + ", file_path string, file_mtime timestamp")


def test_expiry_by_age_and_by_slot(spark):
    files = _files(spark)
    as_of = "2024-03-10T12:00:00Z"
    assert sorted(r["file_path"] for r in expired_files(files, as_of, 3).collect()) == ["imported", "old-file"]
    assert sorted(r["file_path"] for r in expired_files_by_slot(files, as_of, 3).collect()) == [
        "old-file", "old-slot-new-file"]
    assert retained_history(files, as_of, 3).count() == 3


def test_merge_keeps_duplicates(spark):
    df = spark.createDataFrame([("d", "i", "n", "1", "1", "1", "k")], HISTORY_DDL)
    assert merge_history(df, df, df.withColumn("id", F.lit("j"))).count() == 3
