"""UTC rendering of timestamps whatever the session time zone.

Timestamps are instants; rendering one as text or as a calendar date uses the
session time zone. These helpers shift the instant so that the rendering shows
its UTC wall clock, so keys, days and months do not change with the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_utc_wall_clock(ts: str | Column) -> Column:
    """A timestamp whose session-zone rendering is ``ts``'s UTC wall clock."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_text(ts: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.fraction]`` of the UTC wall clock, fraction
    without trailing zeros.

    Built on a timestamp without a zone, since a wall clock that the session's
    zone skips when its clocks change cannot be shown in that zone.
    """
    seconds = F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    since = F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date."""
    return F.to_date(as_utc_wall_clock(ts))


def utc_format(ts: str | Column, pattern: str) -> Column:
    return F.date_format(as_utc_wall_clock(ts), pattern)


def utc_literal(text: str) -> Column:
    """A timestamp literal written as a UTC wall clock, e.g. ``2026-01-01 00:00:00``."""
    return F.lit(text.strip() + "Z").cast("timestamp")
