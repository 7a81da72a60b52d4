"""The warehouse models: staging, intermediate, readings fact and daily summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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
from nimbus.schemas import DAILY_KEY, DEFAULT_ZONE, INTERMEDIATE_COLUMNS, READINGS_COLUMNS, STAGING_NAMES

# Staging columns the intermediate layer does not carry.
_NOT_IN_INTERMEDIATE = ("nascer_sol", "por_sol", "fuso_horario", "codigo_resposta", "base_origem", "id_sistema", "fonte_dado")


def load_time_literal(load_ts) -> Column:
    """One load time per run: a given instant (a column or a value), or the query start time."""
    if isinstance(load_ts, Column):
        return load_ts
    return F.lit(load_ts).cast("timestamp") if load_ts is not None else F.current_timestamp()


def staging_observations(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The raw layer under the warehouse's column names; renaming only.

    ``carry`` columns are appended unchanged (bookkeeping for incremental steps).
    """
    return raw.select([F.col(r).alias(s) for r, s in STAGING_NAMES.items()] + [F.col(c) for c in carry])


def intermediate_from_staging(
    staging: DataFrame, zone: Column | str = DEFAULT_ZONE, load_ts=None, load_ts_column: str | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Local wall-clock time, grain key, hour, day and load time per staged row.

    The wall clock is computed once; the key, hour and day derive from it. The
    load time is ``load_ts`` (one value per run, default the query start) or,
    when several runs are built at once, the column ``load_ts_column``.
    ``carry`` columns are appended unchanged.
    """
    local = local_wall_clock("data_observacao", zone)
    staged = staging.withColumn("_local", truncate_to_second(local))
    carried = {n for n, _ in INTERMEDIATE_COLUMNS}
    exprs = {
        "chave_grao_clima": grain_key(F.col("id_cidade"), F.col("_local")),
        "data_observacao": F.col("_local"),
        "hora_observacao": truncate_to_hour("_local"),
        "data_referencia": truncate_to_day("_local"),
        "hora_do_dia": hour_of_day("_local"),
        "data_carga_dw": F.col(load_ts_column) if load_ts_column else load_time_literal(load_ts),
    }
    cols = []
    for name, dtype in INTERMEDIATE_COLUMNS:
        if name in exprs:
            cols.append(exprs[name].cast(dtype).alias(name))
        elif name in carried and name not in _NOT_IN_INTERMEDIATE:
            cols.append(F.col(name))
    return staged.select(cols + [F.col(c) for c in carry])


def intermediate_observations(
    raw: DataFrame, zone: Column | str = DEFAULT_ZONE, load_ts=None, load_ts_column: str | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The intermediate layer built from raw rows (through the staging names)."""
    extra = tuple(carry) + ((load_ts_column,) if load_ts_column and load_ts_column not in carry else ())
    built = intermediate_from_staging(staging_observations(raw, extra), zone, load_ts, load_ts_column, tuple(carry))
    return built


def mart_readings(intermediate: DataFrame) -> DataFrame:
    """The readings fact layer: formatted local time and measures rounded to 2 places.

    ``data_carga_dw`` is carried from the intermediate row, not restamped.
    """
    exprs = {
        "data_observacao_formatada": format_wall_clock("data_observacao"),
        "temperatura_celsius": round_numeric("temperatura"),
        "sensacao_termica_celsius": round_numeric("sensacao_termica"),
        "velocidade_vento": round_numeric("velocidade_vento"),
    }
    return intermediate.select([(exprs[n] if n in exprs else F.col(n)).cast(t).alias(n) for n, t in READINGS_COLUMNS])


def mart_daily_city(intermediate: DataFrame) -> DataFrame:
    """Daily statistics per (city id, name, country, local day).

    Means skip NULLs; extremes come from the minimum and maximum columns; the
    count includes rows with NULL measures. A renamed city or a changed country
    splits a day, and NULL country is a group of its own. The aggregate is a
    partial-then-final hash aggregate: a busy city is combined map-side.
    """
    return intermediate.groupBy(*DAILY_KEY).agg(
        F.avg("temperatura").alias("media_temperatura"),
        F.min("temperatura_minima").alias("temperatura_minima_dia"),
        F.max("temperatura_maxima").alias("temperatura_maxima_dia"),
        F.avg(F.col("umidade").cast("double")).alias("media_umidade"),
        F.avg("velocidade_vento").alias("media_velocidade_vento"),
        F.count(F.lit(1)).alias("quantidade_leituras"),
    )
