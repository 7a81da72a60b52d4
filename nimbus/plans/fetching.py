"""Jobs over fetched responses: classification, landing, parsing and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators import responses as rs
from nimbus.session import pin_utc
from nimbus.sources.payloads import land_payloads as write_landing
from nimbus.sources.payloads import read_landed
from nimbus.sources.tables import Warehouse, read_table


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(pin_utc(spark), data_dir, "responses")


def accept_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched response accepted, or rejected with a reason."""
    return rs.accept_responses(_responses(spark, data_dir))


def fetch_outcomes_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested city: requests, accepted, rejected, transport errors and the last good fetch."""
    classified = rs.parsed_payloads(_responses(spark, data_dir))
    return classified.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("status").isNull()).alias("transport_errors"),
        F.max(F.when(F.col("accepted"), F.col("requested_at"))).alias("last_accepted_at"),
    )


def land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every accepted payload as JSON lines, one folder per batch; returns the landed payloads."""
    wh = Warehouse.create(spark, "landing")
    path = wh.path("payloads")
    write_landing(rs.payload_objects(_responses(spark, data_dir)), path)
    return read_landed(spark, path)


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land accepted payloads, then parse the landed text with the fixed payload schema."""
    landed = land_payloads(spark, data_dir)
    return rs.parse_payload_text(landed.select("response_id", "element_index", "payload"))


def payload_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf fields of landed payloads that the payload schema does not know."""
    return rs.unknown_fields(land_payloads(spark, data_dir))
