"""Read-side reports over the layers: newest rows, current conditions, collisions, late rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions import grain_key, local_wall_clock, truncate_to_second
from nimbus.operators.models import intermediate_observations, mart_readings
from nimbus.schemas import DEFAULT_ZONE, INTERMEDIATE_NAMES


def newest(df: DataFrame, order: Sequence[Column], n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order``, projected to ``columns``.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own n
    best rows and only those reach the final merge.
    """
    return df.orderBy(*order).limit(n).select(*columns)


def observation_order(time_column: str = "data_observacao") -> list[Column]:
    """Newest first with NULL times first (as the database sorts), ties broken by the grain."""
    return [F.col(time_column).desc_nulls_first(), F.col("id_cidade").asc(), F.col("chave_grao_clima").asc()]


def daily_order() -> list[Column]:
    return [
        F.col("data_referencia").desc_nulls_first(),
        F.col("id_cidade").asc_nulls_first(),
        F.col("cidade").asc_nulls_first(),
        F.col("pais").asc_nulls_first(),
    ]


def latest_per_city(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Current conditions: per city its newest raw row, projected as in the readings layer.

    An aggregate (``max_by`` on the instant) picks the row, so a busy city is
    reduced map-side.
    """
    latest = raw.groupBy("city_id").agg(F.max_by(F.struct(*raw.columns), F.col("datetime")).alias("_r")).select("_r.*")
    readings = mart_readings(intermediate_observations(latest, zone))
    return readings.select(
        "id_cidade",
        "cidade",
        "pais",
        "data_observacao",
        "clima_principal",
        "temperatura_celsius",
        "umidade",
        "velocidade_vento",
    )


def grain_key_collisions(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Grain keys held by more than one raw row: instants sharing one local wall-clock second."""
    local = truncate_to_second(local_wall_clock("datetime", zone))
    keyed = raw.select("city_id", "datetime", local.alias("local_time")).withColumn(
        "chave_grao_clima", grain_key(F.col("city_id"), F.col("local_time"))
    )
    return (
        keyed.groupBy("chave_grao_clima", "city_id", "local_time")
        .agg(F.count(F.lit(1)).alias("instants"), F.min("datetime").alias("first_instant"), F.max("datetime").alias("last_instant"))
        .where("instants > 1")
        .select("city_id", "chave_grao_clima", "local_time", "instants", "first_instant", "last_instant")
    )


def rows_missing_from_layer(raw: DataFrame, layer: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Raw rows whose intermediate image (load time ignored) equals no row of ``layer``.

    NULLs compare equal. The anti join is keyed on the grain key, the
    ingestion time and one struct of the remaining columns (struct equality
    treats NULL fields as equal), so it shuffles on three keys, not on every
    column.
    """
    compared = [c for c in INTERMEDIATE_NAMES if c != "data_carga_dw"]
    rest = [c for c in compared if c not in ("chave_grao_clima", "data_ingestao")]
    image = intermediate_observations(raw, zone, carry=("city_id", "datetime", "ingested_at"))
    image = image.withColumn("_rest", F.struct(*rest))
    stored = layer.select(
        F.col("chave_grao_clima").alias("_s_key"),
        F.col("data_ingestao").alias("_s_ingested"),
        F.struct(*rest).alias("_s_rest"),
    )
    cond = (
        F.col("chave_grao_clima").eqNullSafe(F.col("_s_key"))
        & F.col("data_ingestao").eqNullSafe(F.col("_s_ingested"))
        & F.col("_rest").eqNullSafe(F.col("_s_rest"))
    )
    missing = image.join(stored, cond, "left_anti")
    return missing.select("city_id", "datetime", F.col("data_observacao").alias("local_time"), "ingested_at")
