"""Scalar functions: wall clocks, buckets, grain keys, formatting and rounding."""

from decimal import Decimal

from pyspark.sql import functions as F

from nimbus.functions import (
    epoch_to_timestamp,
    format_wall_clock,
    grain_key,
    hour_of_day,
    local_wall_clock,
    round_half_away_to_int,
    round_numeric,
    truncate_to_day,
    truncate_to_hour,
    truncate_to_second,
)


def _local(spark, epochs, zone_session="UTC"):
    spark.conf.set("spark.sql.session.timeZone", zone_session)
    try:
        df = spark.createDataFrame([(e,) for e in epochs], "e bigint").select(local_wall_clock(epoch_to_timestamp("e")).alias("l"))
        return [
            (r.l, r.k, r.h, r.d, r.s, r.f)
            for r in df.select(
                "l",
                grain_key(F.lit(1001).cast("bigint"), F.col("l")).alias("k"),
                hour_of_day("l").alias("h"),
                truncate_to_day("l").alias("d"),
                truncate_to_hour("l").alias("s"),
                format_wall_clock("l").alias("f"),
            ).collect()
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_documented_grain_key_and_times(spark):
    (l, k, h, d, hr, f), = _local(spark, [1771124399])
    assert k == "0170dc6b7cbd365e574d4866999f7a74"
    assert str(l) == "2026-02-14 23:59:59" and f == "2026-02-14 23:59:59"
    assert h == 23 and str(d) == "2026-02-14 00:00:00" and str(hr) == "2026-02-14 23:00:00"


def test_repeated_daylight_saving_hour_shares_a_key(spark):
    a, b = _local(spark, [1550367000, 1550370600])
    assert a[0] == b[0] and str(a[0]) == "2019-02-16 23:30:00"
    assert a[1] == b[1] == "07b7ea969136075051dcce9cc35ff856"


def test_session_zone_does_not_change_results(spark):
    epochs = [1550367000, 1550370600, 1771124399, 1552201200, 1541300000]
    assert _local(spark, epochs, "America/New_York") == _local(spark, epochs, "UTC")
    assert _local(spark, epochs, "Asia/Kolkata") == _local(spark, epochs, "UTC")


def test_truncation_keeps_wall_clock_fields(spark):
    df = spark.sql("SELECT timestamp_ntz'2019-02-16 23:30:59.987654' AS t")
    r = df.select(truncate_to_second("t").alias("s"), truncate_to_hour("t").alias("h"), truncate_to_day("t").alias("d")).first()
    assert str(r.s) == "2019-02-16 23:30:59" and str(r.h) == "2019-02-16 23:00:00" and str(r.d) == "2019-02-16 00:00:00"


def test_numeric_rounding_follows_the_database(spark):
    values = [26.674999999999997, 1.005, -1.005, 0.125, None, 2.675, 1e-7]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(round_numeric("x").alias("r"))
    got = [r.r for r in df.collect()]
    assert got == [Decimal("26.68"), Decimal("1.01"), Decimal("-1.01"), Decimal("0.13"), None, Decimal("2.68"), Decimal("0.00")]


def test_integer_measures_round_half_away_and_nan_is_null(spark):
    df = spark.createDataFrame([(1012.6,), (1012.5,), (-0.5,), (float("nan"),), (None,)], "x double")
    assert [r.i for r in df.select(round_half_away_to_int("x").alias("i")).collect()] == [1013, 1013, -1, None, None]
