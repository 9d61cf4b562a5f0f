"""Slot arithmetic and time formatting that never depends on the session time zone.

Timestamps are turned into epoch seconds first (``unix_seconds`` is zone-free), and
wall-clock values are built as ``TIMESTAMP_NTZ`` from epoch days, which is zone-free as
well. Text is produced by casting ``TIMESTAMP_NTZ`` to string, which does not consult
the session zone, unlike ``date_format``.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a TIMESTAMP (fractions dropped)."""
    return F.unix_seconds(_col(ts))


def utc_wall_clock(epoch_s) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall clock of an epoch-seconds value."""
    s = _col(epoch_s).cast("long")
    days = F.floor(s / SECONDS_PER_DAY)
    second_of_day = (s - days * SECONDS_PER_DAY).cast("decimal(18,6)")
    return (F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), second_of_day))


def iso_utc_text(epoch_s) -> Column:
    """Epoch seconds as UTC text ``yyyy-MM-ddTHH:mm:ssZ``."""
    text = utc_wall_clock(epoch_s).cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("Z"))


def slot_epoch(epoch_s, minutes: int = 5) -> Column:
    """Round to the nearest slot of the hour: the hour plus I*floor(m/I + 0.5) minutes.

    Seconds are ignored and the grid restarts every hour, so at I=9 15:59 gives 16:03.
    Computed in integers: floor(m/I + 1/2) == floor((2m + I) / 2I) for m >= 0.
    """
    s = _col(epoch_s).cast("long")
    hour_start = s - F.pmod(s, F.lit(3600))
    minute = F.floor(F.pmod(s, F.lit(3600)) / 60)
    steps = F.floor((minute * 2 + minutes) / (2 * minutes))
    return hour_start + steps * (minutes * 60)


def floor_epoch(epoch_s, minutes: int = 5) -> Column:
    """Floor epoch seconds to a multiple of ``minutes`` since the epoch."""
    s = _col(epoch_s).cast("long")
    return s - F.pmod(s, F.lit(minutes * 60))


# An ISO-8601 instant has a date, and ends in a clock time followed by its zone: Z or a numeric offset.
ZONED_TEXT = r"^\s*[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}[T ].*[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_instant(text) -> Column:
    """ISO-8601 text with Z or an offset (optional fraction) to epoch seconds; null if unreadable.

    Text without a date or a zone is not an instant and gives null, rather than being
    read as of today or in the session's zone.
    """
    t = _col(text)
    return F.when(t.rlike(ZONED_TEXT), F.unix_seconds(F.try_to_timestamp(t)))


def local_wall_clock(epoch_s, tz) -> Column:
    """TIMESTAMP_NTZ holding the wall clock of an instant in zone ``tz`` (text or column)."""
    zone = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock(epoch_s))


def directory_key(epoch_s, tz: str = "Asia/Singapore") -> Column:
    """The history directory key: local time in ``tz`` written ``yyyyMMdd_HHmm``."""
    text = local_wall_clock(epoch_s, tz).cast("string")
    return F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2),
                    F.lit("_"), F.substring(text, 12, 2), F.substring(text, 15, 2))


def ntz_epoch_seconds(ntz) -> Column:
    """Epoch seconds of a TIMESTAMP_NTZ read as UTC, without the session zone."""
    t = _col(ntz)
    return (F.unix_date(t.cast("date")).cast("long") * SECONDS_PER_DAY
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def directory_key_epoch(key, tz: str = "Asia/Singapore") -> Column:
    """Epoch seconds of a ``yyyyMMdd_HHmm`` key read as local time in ``tz``; null if unreadable."""
    k = _col(key)
    fields = [F.substring(k, start, length).try_cast("int")
              for start, length in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2))]
    local = F.try_make_timestamp_ntz(*fields, F.lit(0))
    local = F.when(k.rlike(r"^[0-9]{8}_[0-9]{4}$"), local)
    return ntz_epoch_seconds(F.convert_timezone(F.lit(tz), F.lit("UTC"), local))


# Names in Python's zone database that the JVM's zone rules do not accept as region ids.
NOT_JVM_ZONES = ("Factory", "ROC", "localtime")


def known_zone_names() -> list[str]:
    """IANA zone names (including legacy links such as "Singapore") that Spark can convert to.

    Used to guard per-row zone columns, so an unknown name gives null instead of failing
    the query.
    """
    return sorted(z for z in zoneinfo.available_timezones()
                  if not z.startswith(("posix/", "right/")) and z not in NOT_JVM_ZONES)
