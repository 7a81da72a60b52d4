"""Jobs over the stored raw history: the models, their scalar parts and the data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions import (
    format_wall_clock,
    grain_key,
    hour_of_day,
    local_wall_clock,
    round_numeric,
    truncate_to_day,
    truncate_to_hour,
    truncate_to_second,
)
from nimbus.operators import models as m
from nimbus.operators import quality
from nimbus.operators.incremental import high_water_mark as layer_mark
from nimbus.plans import inputs
from nimbus.plans.cycle import DAILY_VIEW, STAGING_VIEW
from nimbus.schemas import DEFAULT_ZONE
from nimbus.sources.tables import Warehouse

# The warehouse's declared data tests, per layer.
NOT_NULL_TESTS = {
    "staging": ["id_cidade", "data_observacao"],
    "intermediate": ["chave_grao_clima", "id_cidade", "data_observacao"],
    "readings": ["chave_grao_clima"],
}
UNIQUE_TESTS = {"intermediate": ["chave_grao_clima"], "readings": ["chave_grao_clima"]}


def staging_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw layer under the warehouse's column names as a view."""
    raw = inputs.raw_history(spark, data_dir)
    raw.createOrReplaceTempView("raw_weather_observations")
    staged = m.staging_observations(spark.table("raw_weather_observations"))
    staged.createOrReplaceTempView(STAGING_VIEW)
    return spark.table(STAGING_VIEW)


def intermediate_observations(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Build the intermediate layer from raw and store it partitioned by local day."""
    wh = Warehouse.create(spark, "intermediate")
    return wh.overwrite("intermediate", m.intermediate_observations(inputs.raw_history(spark, data_dir), zone), cut_lineage=False)


def mart_readings(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Build the readings fact layer from the intermediate layer and store it partitioned by local day."""
    wh = Warehouse.create(spark, "readings")
    inter = m.intermediate_observations(inputs.raw_history(spark, data_dir), zone)
    return wh.overwrite("readings", m.mart_readings(inter), cut_lineage=False)


def mart_daily_city(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Store the intermediate layer, then publish the daily per-city view over it."""
    wh = Warehouse.create(spark, "daily")
    inter = wh.overwrite("intermediate", m.intermediate_observations(inputs.raw_history(spark, data_dir), zone), cut_lineage=False)
    return wh.publish_view(DAILY_VIEW, m.mart_daily_city(inter))


def _raw_times(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    raw = inputs.raw_history(spark, data_dir)
    return raw.select("city_id", "datetime", local_wall_clock("datetime", zone).alias("_local"))


def local_wall_clock_query(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Observation instants as local wall-clock times of one zone (default São Paulo)."""
    return _raw_times(spark, data_dir, zone).withColumnRenamed("_local", "local_time")


def time_buckets(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Local observation times truncated to the second, the hour and the day."""
    t = _raw_times(spark, data_dir, zone)
    return t.select(
        "city_id",
        "datetime",
        truncate_to_second("_local").alias("local_second"),
        truncate_to_hour("_local").alias("local_hour"),
        truncate_to_day("_local").alias("local_day"),
    )


def hour_of_day_query(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Local hour of day of each observation."""
    t = _raw_times(spark, data_dir, zone)
    return t.select("city_id", "datetime", hour_of_day("_local").alias("hora_do_dia"))


def grain_key_query(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each observation's grain key from city id and local wall-clock second."""
    t = _raw_times(spark, data_dir, zone)
    return t.select("city_id", "datetime", grain_key(F.col("city_id"), F.col("_local")).alias("chave_grao_clima"))


def format_timestamp(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each local observation time as fixed-width text."""
    t = _raw_times(spark, data_dir, zone)
    return t.select("city_id", "datetime", format_wall_clock(truncate_to_second("_local")).alias("data_observacao_formatada"))


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, feels-like and wind speed rounded to two places as the warehouse's numeric type does."""
    raw = inputs.raw_history(spark, data_dir)
    return raw.select(
        "city_id",
        "datetime",
        round_numeric("temperature").alias("temperatura_celsius"),
        round_numeric("feels_like").alias("sensacao_termica_celsius"),
        round_numeric("wind_speed").alias("velocidade_vento"),
    )


def high_water_mark(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The intermediate layer's high-water mark: its latest local observation time."""
    return layer_mark(m.intermediate_observations(inputs.raw_history(spark, data_dir), zone))


def _layers(spark: SparkSession, data_dir: str, zone: str) -> dict[str, DataFrame]:
    raw = inputs.raw_history(spark, data_dir)
    inter = m.intermediate_observations(raw, zone)
    return {"staging": m.staging_observations(raw), "intermediate": inter, "readings": m.mart_readings(inter)}


def check_not_null(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The six not-null tests over the staging, intermediate and readings layers."""
    layers = _layers(spark, data_dir, zone)
    parts = [quality.null_counts(layers[model], model, cols) for model, cols in NOT_NULL_TESTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Grain keys held by more than one row in the intermediate and readings layers."""
    layers = _layers(spark, data_dir, zone)
    parts = [quality.duplicate_keys(layers[model], model, c) for model, cols in UNIQUE_TESTS.items() for c in cols]
    return parts[0].unionByName(parts[1])


def data_tests(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The eight declared data tests: model, column, test, failures, passed."""
    return quality.data_tests(_layers(spark, data_dir, zone), NOT_NULL_TESTS, UNIQUE_TESTS)
