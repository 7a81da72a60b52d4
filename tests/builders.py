"""Small input tables built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from nimbus.schemas import OBSERVATIONS_SCHEMA, RAW_COLUMNS, ddl

UTC = dt.timezone.utc


def ts(epoch_seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch_seconds, UTC).replace(tzinfo=None)


def observation(
    landing_id,
    batch_id,
    landed_at,
    city,
    name,
    epoch,
    temp=20.0,
    tmin=19.0,
    tmax=21.0,
    humidity=80.0,
    wind=1.0,
    country="BR",
    weather=("Rain", "light rain"),
    pressure=1012.0,
):
    """One landed observation row in the observations layout."""
    conditions = None if weather is None else [(500, weather[0], weather[1], "10n")]
    return (
        landing_id,
        batch_id,
        ts(landed_at),
        (-42.5, -5.25),
        conditions,
        "stations",
        (temp, None, tmin, tmax, pressure, humidity, None, None),
        10000.0,
        (wind, 120.0, None),
        (75.0,),
        epoch,
        (1, 7, country, None, None),
        -10800,
        city,
        name,
        200,
    )


def observations(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def runs(spark: SparkSession, batch_ids, start=1_700_000_000) -> DataFrame:
    """One run per batch, load times increasing with the batch id."""
    return spark.createDataFrame([(b, ts(start + 300 * b)) for b in batch_ids], "batch_id bigint, run_ts timestamp")


def empty_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ddl(RAW_COLUMNS))
