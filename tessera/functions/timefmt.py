"""Time arithmetic that does not depend on the session time zone.

Spark renders and truncates timestamps in the session zone.  These helpers work on the
instant's microseconds since the epoch, so their results are UTC whatever the zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def utc_text(ts: Column, millis: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (with ``.SSS`` when ``millis``) of an instant, in UTC."""
    micros = F.unix_micros(ts)
    in_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = F.floor(in_day / F.lit(MICROS_PER_SECOND))
    parts = [
        F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit(" "),
        _two(F.floor(seconds / 3600)), F.lit(":"),
        _two(F.floor(F.pmod(seconds, F.lit(3600)) / 60)), F.lit(":"),
        _two(F.pmod(seconds, F.lit(60))),
    ]
    if millis:
        ms = F.floor(F.pmod(in_day, F.lit(MICROS_PER_SECOND)) / 1000)
        parts += [F.lit("."), F.lpad(ms.cast("string"), 3, "0")]
    return F.when(ts.isNotNull(), F.concat(*parts))
