"""Time expressions.

Bar and tick times are kept as zone-less wall-clock timestamps (``timestamp_ntz``). Every
expression here gives the same result whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# A date, optionally followed by a time, optionally followed by a UTC offset or Z.
_WALL_CLOCK = r"^(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?$"

# The UTC offset, at most 18 hours, behind a time.
_ZONED = r"^\S+[ T]\d{2}:\d{2}[^ +Z-]*\s*(Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?|[+-]18(?::?00)?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text: Column | str) -> Column:
    """Parse date or date-time text and drop any UTC offset without converting.

    ``'2025-04-08 04:00:00-04:00'`` gives 04:00 on 2025-04-08, ``'2025-04-03'`` gives
    midnight, anything else (after trimming blanks) gives null.
    """
    body = F.regexp_extract(F.trim(_col(text)), _WALL_CLOCK, 1)
    return F.nullif(body, F.lit("")).try_cast("timestamp_ntz")


def zoned_instant(text: Column | str) -> Column:
    """The instant (``timestamp``) of date and time text with a UTC offset or Z; null for any other text."""
    zone = F.regexp_extract(F.trim(_col(text)), _ZONED, 1)
    digits = F.rpad(F.regexp_replace(zone, "[^0-9]", ""), 4, "0")
    minutes = F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")
    ahead = F.when(zone.startswith("-"), -minutes).otherwise(minutes)
    local = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), wall_clock(text))
    return F.when(zone != "", F.timestamp_micros(local - ahead.cast("bigint") * 60_000_000))


def floor_hours(ts: Column | str, hours: int = 4) -> Column:
    """Floor a wall-clock timestamp to the start of its ``hours``-hour block of the day."""
    t = _col(ts)
    start = t.cast("date").cast("timestamp_ntz")
    block = (F.floor(F.hour(t) / hours) * hours).cast("int")
    return F.timestamp_add("HOUR", block, start)


def day_start(ts: Column | str) -> Column:
    """Midnight of the timestamp's day, zone-less."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """Midnight of the first day of the month, zone-less."""
    return F.trunc(_col(ts).cast("date"), "MM").cast("timestamp_ntz")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Day, month, year, hour and a quarter label such as ``'2025Q2'``."""
    t = _col(ts)
    return {
        "day": F.dayofmonth(t),
        "month": F.month(t),
        "year": F.year(t),
        "hour": F.hour(t),
        "quarter": F.concat(F.year(t).cast("string"), F.lit("Q"), F.quarter(t).cast("string")),
    }


def date_key(ts: Column | str) -> Column:
    """``year * 10000 + month * 100 + day`` as a bigint."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("bigint")


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock time (``timestamp_ntz``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(EPOCH_NTZ))


def epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds, whole or fractional, as a UTC wall-clock time (``timestamp_ntz``); null
    outside years 1 to 9999."""
    whole = F.floor(_col(ms))
    micros = whole * 1000 + F.round((_col(ms) - whole) * 1000).cast("bigint")
    in_range = _col(ms).between(-62_135_596_800_000, 253_402_300_799_999)
    return F.when(in_range, F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ)))


def wall_clock_literal(value: dt.datetime) -> Column:
    """A zone-less time. ``F.lit`` would make a zoned one, whose wall clock follows the session."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def minute_text(ts: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm`` of a zone-less time, whatever the session's time zone."""
    t = _col(ts)
    return F.concat(F.date_format(t.cast("date"), "dd/MM/yyyy"), F.lit(" "), F.format_string("%02d:%02d", F.hour(t), F.minute(t)))


def month_shift(d: Column | str, months: int) -> Column:
    """First day of the month ``months`` after the month of ``d``."""
    return F.add_months(F.trunc(_col(d).cast("date"), "MM"), months)


def partition_parts(text: Column | str) -> dict[str, Column]:
    """Year, month and day read from characters 1-4, 6-7 and 9-10 of date text, as integers
    (null when a part is not a number)."""
    t = _col(text)
    return {
        "year": F.substring(t, 1, 4).try_cast("int"),
        "month": F.substring(t, 6, 2).try_cast("int"),
        "day": F.substring(t, 9, 2).try_cast("int"),
    }
