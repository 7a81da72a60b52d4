"""Shared input preparation: landed observations to stamped raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus.operators.conform import conform_raw, rejected_batches, stamp_audit_columns
from nimbus.operators.normalize import normalize_observations
from nimbus.session import pin_utc
from nimbus.sources.tables import read_table


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(pin_utc(spark), data_dir, "observations")


def raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer as already stored before the first landing batch."""
    return read_table(pin_utc(spark), data_dir, "raw_weather")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(pin_utc(spark), data_dir, "runs")


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_observations(observations(spark, data_dir))


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_raw(normalized(spark, data_dir))


def stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows of valid batches with each batch's run time and the source name."""
    return stamp_audit_columns(conformed(spark, data_dir), runs(spark, data_dir))


def held_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing batches held back whole, with the reason."""
    return rejected_batches(normalized(spark, data_dir))
