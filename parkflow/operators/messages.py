"""Message payloads and the readings they carry.

A payload is UTF-8 JSON of one object with members dt, id, development, location,
availableLots and lotType, all text; null members are omitted. A *bad* message has a
non-null value that is not valid UTF-8 or not the text of one JSON object. A null
value decodes to six nulls, as does ``{}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.json import encode_payload, is_bad_parsed, parse_payload
from parkflow.functions.text import location_token
from parkflow.functions.time import ZONED_TEXT, directory_key, parse_instant
from parkflow.operators.common import compute_once, materialize
from parkflow.schemas import HISTORY_COLUMNS, READING_FIELDS

MESSAGE_ID = ("partition", "offset")


def encode_messages(readings: DataFrame) -> DataFrame:
    """Add ``key`` (always null) and ``value``: the reading as a six-field JSON payload."""
    return readings.withColumn("key", F.lit(None).cast("binary")).withColumn("value", encode_payload())


def _parsed(messages: DataFrame) -> DataFrame:
    """Messages with ``_r`` (the payload parsed once) and ``_bad``."""
    parsed = compute_once(messages, _r=parse_payload("value"))
    return parsed.withColumn("_bad", is_bad_parsed("value", "_r"))


def decode_messages(messages: DataFrame, on_error: str = "fail", keep=MESSAGE_ID) -> DataFrame:
    """Decode payloads into six text columns, keeping ``keep`` columns to identify them.

    ``on_error="fail"`` raises on the first bad message; ``"drop"`` leaves bad messages
    out (use :func:`quarantine_messages` to keep them). Each payload is parsed once.
    """
    parsed = _parsed(messages)
    bad = F.col("_bad")
    if on_error == "fail":
        checked = parsed.where(
            F.when(bad, F.raise_error(F.concat(F.lit("bad message at partition "),
                                               F.col("partition").cast("string"), F.lit(" offset "),
                                               F.col("offset").cast("string"))))
            .otherwise(F.lit(True)))
    elif on_error == "drop":
        checked = parsed.where(~bad)
    else:
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    return checked.select(*keep, *[F.col("_r")[f].alias(f) for f in READING_FIELDS])


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """The bad messages, unchanged: partition, offset and value."""
    return _parsed(messages).where(F.col("_bad")).select("partition", "offset", "value")


def split_messages(messages: DataFrame, keep=MESSAGE_ID, scratch: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(decoded good messages, quarantined bad messages); together they hold every message once.

    The log is read and parsed once; both parts read the stored result, in ``scratch`` if given.
    """
    columns = dict.fromkeys([*MESSAGE_ID, *keep])
    parsed = materialize(_parsed(messages).select(
        *columns, *[F.col("_r")[f].alias(f"_{f}") for f in READING_FIELDS], F.when(F.col("_bad"), F.col("value")).alias("_value"), "_bad"), "parsed-messages", scratch)
    good = parsed.where("not _bad").select(*keep, *[F.col(f"_{f}").alias(f) for f in READING_FIELDS])
    return good, parsed.where("_bad").select(*MESSAGE_ID, F.col("_value").alias("value"))


def exclude_lot_types(readings: DataFrame, types=("Y",)) -> DataFrame:
    """Drop readings of the excluded lot types and readings without a lot type.

    Case-sensitive and untrimmed: "y", "Y " and "" are kept.
    """
    return readings.where(F.col("lotType").isNotNull() & ~F.col("lotType").isin(list(types)))


def split_location(readings: DataFrame) -> DataFrame:
    """Add lat and lon: the first and second tokens of location split on single spaces."""
    return (readings.withColumn("lat", location_token("location", 0))
            .withColumn("lon", location_token("location", 1)))


def partition_key(readings: DataFrame, tz: str = "Asia/Singapore") -> DataFrame:
    """Add ``_dt``: dt read as an ISO-8601 instant, shown in ``tz`` as yyyyMMdd_HHmm."""
    return readings.withColumn("_dt", directory_key(parse_instant("dt"), tz))


def to_history(readings: DataFrame, types=("Y",), tz: str = "Asia/Singapore") -> DataFrame:
    """Cleaned readings in the stored layout dt, id, development, availableLots, lat, lon, _dt."""
    return (readings.transform(exclude_lot_types, types)
            .transform(split_location)
            .transform(partition_key, tz)
            .select(*HISTORY_COLUMNS))


def message_lag(messages: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Per slot: how long after the slot its messages were appended, in seconds.

    Bad messages and messages whose dt is not an instant are left out. ``n_late``
    counts messages appended more than ``late_minutes`` after their slot. The median is
    the exact median of the lags in whole seconds (floored): its aggregation buffer holds
    one entry per distinct second of lag, so it stays small however many messages a
    slot has.
    """
    readings = decode_messages(messages, on_error="drop", keep=("timestamp",))
    slot_micros = F.when(F.col("dt").rlike(ZONED_TEXT), F.unix_micros(F.try_to_timestamp("dt")))
    lag = (F.unix_micros("timestamp") - slot_micros) / 1e6
    timed = readings.select("dt", lag.alias("_lag")).where(F.col("_lag").isNotNull())
    return timed.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("_lag").alias("min_lag_s"),
        F.percentile(F.floor("_lag"), F.lit(0.5)).alias("median_lag_s"),
        F.max("_lag").alias("max_lag_s"),
        F.sum((F.col("_lag") > late_minutes * 60).cast("long")).alias("n_late"))


def resent_messages(messages: DataFrame) -> DataFrame:
    """Payloads that appear at more than one offset of a topic partition, with their copies.

    A partial aggregation, so a payload resent millions of times travels as a few rows.
    """
    return (messages.where(F.col("value").isNotNull())
            .groupBy("topic", "partition", "value")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .where(F.col("n_copies") > 1))
