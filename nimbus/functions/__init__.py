"""Scalar column functions: time conversion, grain keys and warehouse rounding."""

from nimbus.functions.clock import (
    epoch_to_timestamp,
    format_wall_clock,
    hour_of_day,
    local_wall_clock,
    truncate_to_day,
    truncate_to_hour,
    truncate_to_second,
    utc_wall_clock,
)
from nimbus.functions.keys import grain_key
from nimbus.functions.numeric import nan_to_null, round_half_away_to_int, round_numeric

__all__ = [
    "format_wall_clock",
    "grain_key",
    "hour_of_day",
    "local_wall_clock",
    "nan_to_null",
    "round_half_away_to_int",
    "round_numeric",
    "truncate_to_day",
    "truncate_to_hour",
    "truncate_to_second",
    "utc_wall_clock",
]
