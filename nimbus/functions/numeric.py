"""Numeric conversions that follow the warehouse's database semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other doubles keep their value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_away_to_int(c: Column | str) -> Column:
    """A double measure stored as an integer: NaN to NULL, then half away from zero."""
    return F.round(nan_to_null(c), 0).cast("int")


def round_numeric(c: Column | str, scale: int = 2) -> Column:
    """Round a double the way ``round(x::numeric, scale)`` does.

    The double is first written with 15 significant digits, as the database's
    double-to-numeric conversion does, then rounded half away from zero, so
    26.674999999999997 gives 26.68. ``try_cast`` keeps NULL (and NaN) as NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string("%.15g", c).try_cast(f"decimal(38,{scale})")
