"""The intermediate layer's grain key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nimbus.functions.clock import format_wall_clock, truncate_to_second


def grain_key(city_id: Column | str, local_time: Column | str) -> Column:
    """Lower-case hex MD5 of ``<city_id>-<yyyy-MM-dd HH:mm:ss>`` over the local wall clock.

    ``concat`` (not ``concat_ws``) so that a NULL part gives a NULL key. Two
    instants of a repeated daylight-saving hour share a key.
    """
    cid = F.col(city_id) if isinstance(city_id, str) else city_id
    t = F.col(local_time) if isinstance(local_time, str) else local_time
    return F.md5(F.concat(cid.cast("string"), F.lit("-"), format_wall_clock(truncate_to_second(t))))
