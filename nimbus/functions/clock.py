"""Instants and wall clocks.

Instants (``timestamp``) are converted to a zone's wall clock (``timestamp_ntz``)
exactly once. Every expression here is independent of the session time zone:
the UTC wall clock of an instant is its epoch microseconds added to the
zone-less epoch, and truncation and formatting work on zone-less microseconds
and casts of ``timestamp_ntz``, never through a cast that consults the session
zone. The expressions are plain arithmetic, so they stay small inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nimbus.schemas import DEFAULT_ZONE

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to an instant. A payload's zone offset never moves it."""
    return F.timestamp_seconds(_col(c))


def utc_wall_clock(c: Column | str) -> Column:
    """The UTC wall clock of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), _ntz_epoch())


def local_wall_clock(c: Column | str, zone: Column | str = DEFAULT_ZONE) -> Column:
    """The wall clock of an instant in ``zone`` (a name, or a column of names) under IANA rules, without offset.

    Two instants of a repeated daylight-saving hour give the same wall clock;
    fractional seconds are kept.
    """
    return F.convert_timezone(F.lit("UTC"), zone if isinstance(zone, Column) else F.lit(zone), utc_wall_clock(c))


def _truncate(c: Column, unit_micros: int) -> Column:
    micros = F.timestamp_diff("MICROSECOND", _ntz_epoch(), c)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(unit_micros)), c)


def truncate_to_second(c: Column | str) -> Column:
    return _truncate(_col(c), _MICROS_PER_SECOND)


def truncate_to_hour(c: Column | str) -> Column:
    return _truncate(_col(c), _MICROS_PER_HOUR)


def truncate_to_day(c: Column | str) -> Column:
    return F.to_date(_col(c)).cast("timestamp_ntz")


def hour_of_day(c: Column | str) -> Column:
    """Hour 0 to 23 of a wall-clock time."""
    return F.hour(_col(c))


def format_wall_clock(c: Column | str) -> Column:
    """A wall-clock time as fixed-width text, ``yyyy-MM-dd HH:mm:ss`` (24-hour, zero-padded).

    Fractional seconds are truncated; the text of a ``timestamp_ntz`` carries no zone.
    """
    return truncate_to_second(_col(c)).cast("string")
