"""Jobs that keep the warehouse complete: holes to backfill, fetches to retry, batches to recover, local time everywhere."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.operators.conform import conform_types, required_value_violations
from nimbus.operators.models import intermediate_observations
from nimbus.operators.upsert import latest_per_key, upsert
from nimbus.plans import inputs
from nimbus.plans.history import final_raw
from nimbus.schemas import DEFAULT_ZONE, RAW_KEY, RAW_NAMES, REQUIRED_COLUMNS, SOURCE_NAME
from nimbus.session import checkpoint_root, pin_utc
from nimbus.sources.tables import Warehouse, read_table

log = logging.getLogger("nimbus")

_HOUR_MICROS = 3_600_000_000


def known_zones(spark: SparkSession) -> list[str]:
    """The time zone names that Spark can convert to: about 600, whatever the data."""
    return sorted(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())


def intermediate_by_city_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intermediate layer in each city's own local time, written by local day.

    A city that is not listed, or whose zone is not the name of one, keeps the default zone.
    """
    cities = read_table(pin_utc(spark), data_dir, "cities")
    zones = cities.where(F.col("zone").isin(known_zones(spark))).select("city_id", F.col("zone").alias("_zone"))
    raw = final_raw(spark, data_dir).join(zones, "city_id", "left").withColumn("_zone", F.coalesce("_zone", F.lit(DEFAULT_ZONE)))
    local = intermediate_observations(raw, F.col("_zone"), carry=("_zone",)).drop("_zone")
    return Warehouse.create(spark, "city-zones").overwrite("intermediate", local, cut_lineage=False)


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, hour of the first attempt and final status: requests, those retried, all attempts and the retries among them.

    Requests are put together by an aggregate over (city, request), so a busy city is spread over tasks.
    """
    attempts = read_table(pin_utc(spark), data_dir, "fetch_attempts")
    order = F.struct("attempted_at", "attempt_id")
    # Copies of an attempt are alike in all that is taken here, but count once.
    requests = attempts.groupBy("city_id", "request_id").agg(
        F.min("attempted_at").alias("first"), F.max_by(F.struct("status"), order).alias("last"), F.count_distinct("attempt_id").alias("attempts")
    )
    micros = F.unix_micros("first")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))
    return (
        requests.groupBy("city_id", hour.alias("hour"), F.col("last.status").alias("final_status"))
        .agg(F.count("*").alias("requests"), F.count_if(F.col("attempts") > 1).alias("retried"), F.sum("attempts").alias("attempts"))
        .withColumn("retries", F.col("attempts") - F.col("requests"))
    )


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, every unbroken run of local days without a reading, up to the last day on which any city has one."""
    checkpoint_root(spark)
    days = intermediate_observations(final_raw(spark, data_dir, [])).select("id_cidade", F.to_date("data_referencia").alias("day")).distinct().checkpoint(eager=True)
    end = days.agg(F.max("day").alias("day")).first()["day"]
    city = Window.partitionBy("id_cidade").orderBy("day")
    following = days.withColumn("next", F.coalesce(F.lead("day").over(city), F.date_add(F.lit(end).cast("date"), 1)))
    first, last = F.date_add("day", 1), F.date_sub("next", 1)
    holes = following.select("id_cidade", *[d.cast("timestamp_ntz").alias(n) for d, n in ((first, "first_day"), (last, "last_day"))], (F.datediff(last, first) + 1).cast("bigint").alias("days"))
    return holes.where("days > 0")


def recover_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete rows of failed batches into raw, where nothing later has arrived for their keys.

    Incomplete rows go to a quarantine with what they lack. Returns raw with the failed batch that each recovered row came from.
    """
    wh = Warehouse.create(pin_utc(spark), "recovery")
    wh.overwrite("raw", final_raw(spark, data_dir), cut_lineage=False)
    rows = inputs.normalized(spark, data_dir)
    lacking = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS])
    marked = rows.withColumn("lacking", lacking)
    wh.overwrite("quarantine", marked.where("lacking <> ''").select("landing_id", "batch_id", "lacking"), cut_lineage=False)
    failed = required_value_violations(rows).select("batch_id", F.col("batch_id").alias("recovered_from"))
    complete = conform_types(marked.where("lacking = ''"))
    # Only rows of failed batches are sent whole; of all others, the time of each key's latest arrival is enough.
    arrival = F.struct("landed_at", "landing_id")
    latest = complete.groupBy(*RAW_KEY).agg(F.max(arrival).alias("latest"))
    late = latest_per_key(complete.join(F.broadcast(failed), "batch_id"), RAW_KEY, ["landed_at", "landing_id"])
    winners = late.join(latest, RAW_KEY).where(arrival.eqNullSafe(F.col("latest")))
    stamped = winners.withColumns({"ingested_at": F.current_timestamp(), "source_name": F.lit(SOURCE_NAME)}).select(*RAW_NAMES, "recovered_from")
    recovered = wh.overwrite("recovered", stamped, cut_lineage=False)
    log.info("recovered rows per batch: %s", recovered.groupBy("recovered_from").count().orderBy("recovered_from").take(20))
    wh.rewrite_partitions("raw", upsert(wh.touched("raw", recovered), recovered.select(RAW_NAMES)))
    return wh.read("raw").join(recovered.select(*RAW_KEY, "recovered_from"), RAW_KEY, "left").select(*RAW_NAMES, "recovered_from")
