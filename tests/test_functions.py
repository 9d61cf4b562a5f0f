"""Column expressions on hand-built rows: slots, keys, counts, locations, colours, labels."""

import datetime as dt

import pytest
from parkflow.functions.text import leading_int, location_token
from parkflow.functions.time import (directory_key, directory_key_epoch, epoch_seconds, iso_utc_text,
                                     parse_instant, slot_epoch)

UTC = dt.timezone.utc


def _one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize("poll, minutes, text, key", [
    (dt.datetime(2024, 1, 1, 15, 2, 59, tzinfo=UTC), 5, "2024-01-01T15:00:00Z", "20240101_2300"),
    (dt.datetime(2024, 1, 1, 15, 3, 0, tzinfo=UTC), 5, "2024-01-01T15:05:00Z", "20240101_2305"),
    (dt.datetime(2024, 1, 1, 15, 58, 0, tzinfo=UTC), 5, "2024-01-01T16:00:00Z", "20240102_0000"),
    (dt.datetime(2024, 1, 1, 15, 5, 0, tzinfo=UTC), 10, "2024-01-01T15:10:00Z", "20240101_2310"),
    (dt.datetime(2024, 1, 1, 15, 59, 0, tzinfo=UTC), 9, "2024-01-01T16:03:00Z", "20240102_0003"),
    (dt.datetime(2024, 12, 31, 23, 58, 30, tzinfo=UTC), 5, "2025-01-01T00:00:00Z", "20250101_0800"),
])
def test_slot_rounds_minute_of_hour_half_up(spark, poll, minutes, text, key):
    df = spark.createDataFrame([(poll,)], "t timestamp")
    s = slot_epoch(epoch_seconds("t"), minutes)
    row = df.select(iso_utc_text(s).alias("dt"), directory_key(s).alias("k")).first()
    assert (row["dt"], row["k"]) == (text, key)


def test_directory_key_ignores_session_zone_across_clock_change(spark):
    got = _one_col(spark, ["2024-03-09T18:35:00Z", "2024-01-01T16:00:00Z", "2024-03-10T07:35:00.5+08:00",
                           "09/03/24 20:05:00", None, "", "2024-03-10 02:35:00", "2024-03-10"], "dt string",
                   directory_key(parse_instant("dt")))
    assert got == ["20240310_0235", "20240102_0000", "20240310_0735", None, None, None, None, None]


def test_directory_key_reads_back_as_local_time(spark):
    got = _one_col(spark, ["20240310_0235", "20241399_0000", None, "x"], "k string", directory_key_epoch("k"))
    assert got == [int(dt.datetime(2024, 3, 9, 18, 35, tzinfo=UTC).timestamp()), None, None, None]


def test_leading_integer(spark):
    values = ["12", " 7", "+5", "-3", "12.9", "12abc", "1e3", "0x1A", "", "n/a", None,
              "99999999999999999999", "\t42 spaces"]
    got = _one_col(spark, values, "a string", leading_int("a"))
    assert got == [12, 7, 5, -3, 12, 12, 1, 0, None, None, None, None, 42]


@pytest.mark.parametrize("location, lat, lon", [
    ("1.3 103.8", "1.3", "103.8"), ("", "", None), ("1.3", "1.3", None),
    ("1.3  103.8", "1.3", ""), ("1 2 3", "1", "2"), (None, None, None),
])
def test_split_location(spark, location, lat, lon):
    df = spark.createDataFrame([(location,)], "location string")
    row = df.select(location_token("location", 0), location_token("location", 1)).first()
    assert tuple(row) == (lat, lon)
