"""One scheduled cycle and the model refresh over stored layers.

A cycle validates one landing batch, keeps it for replay, upserts it into the
raw layer, then refreshes the intermediate and readings layers incrementally
and republishes the daily view. The model refresh reads only what is later
than each layer's high-water mark: on raw that filter prunes to the newest
month partitions.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions import local_wall_clock
from nimbus.operators.conform import conform_raw, rejected_batches, stamp_audit_columns, stamp_run
from nimbus.operators.incremental import mark_value, sync_columns
from nimbus.operators.models import intermediate_observations, mart_daily_city, mart_readings
from nimbus.operators.normalize import normalize_observations
from nimbus.operators.upsert import latest_per_key, replace_by_key, upsert
from nimbus.schemas import DEFAULT_ZONE, INTERMEDIATE_COLUMNS, RAW_KEY, RAW_NAMES, READINGS_COLUMNS
from nimbus.sources.catalog import ensure_layers, publish_views
from nimbus.sources.tables import Warehouse

log = logging.getLogger("nimbus")

DAILY_VIEW = "mart_weather_daily_city"
STAGING_VIEW = "stg_weather_observations"

# Error conditions that mean a stored layer lacks a column or a relation.
MISSING_OBJECT_CONDITIONS = (
    "UNRESOLVED_COLUMN",
    "FIELD_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "PATH_NOT_FOUND",
)


class BatchRejected(ValueError):
    """A landing batch lacks a required value; nothing was written."""


@dataclass
class CycleReport:
    batch_id: int | None
    raw_rows: int
    failed: bool = False
    reason: str | None = None


_DAY_MICROS = 86_400_000_000


def _raw_mark_bound(micros: int) -> F.Column:
    """A loose instant bound for ``local time > mark``: no zone is a day away from UTC."""
    return F.col("datetime") > F.timestamp_micros(F.lit(micros - _DAY_MICROS))


def _day_of(micros: int) -> _dt.date:
    return (_dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=micros)).date()


def full_refresh(wh: Warehouse, zone: str = DEFAULT_ZONE, load_ts=None) -> DataFrame:
    """Rebuild the intermediate and readings layers from the whole raw layer.

    Earlier contents are discarded, so rows an incremental mark dropped are
    admitted. The daily view is republished over the new intermediate layer.
    """
    inter = wh.overwrite("intermediate", intermediate_observations(wh.read("raw"), zone, load_ts), cut_lineage=False, arranged=True)
    readings = wh.overwrite("readings", mart_readings(inter), cut_lineage=False, arranged=True)
    wh.publish_view(DAILY_VIEW, mart_daily_city(inter))
    return readings


def sync_stored_layer(wh: Warehouse, layer: str, model_columns) -> DataFrame:
    """Rewrite a stored layer with exactly the model's columns when they differ; returns the layer."""
    stored = wh.read(layer)
    if [(f.name, f.dataType.simpleString()) for f in stored.schema.fields] != [
        (n, t.replace(" ", "")) for n, t in model_columns
    ]:
        log.info("syncing stored columns of %s to the model", layer)
        stored = wh.overwrite(layer, sync_columns(stored, model_columns))
    return stored


def refresh_models(wh: Warehouse, zone: str = DEFAULT_ZONE, load_ts=None, mode: str = "observed") -> DataFrame:
    """One incremental run of the intermediate and readings layers; returns the readings layer.

    A layer that does not exist yet gets a full build. Stored columns are
    synced to the model first. The intermediate layer takes raw rows later
    than its mark (local observation time, or ingestion time with
    ``mode="ingested"``), replacing rows by grain key; the readings layer
    takes intermediate rows later than its own mark.
    """
    if not wh.exists("intermediate"):
        inter = wh.overwrite("intermediate", intermediate_observations(wh.read("raw"), zone, load_ts), cut_lineage=False, arranged=True)
    else:
        # The mark is read from the layer as stored, before its columns are synced.
        if mode == "observed":
            mark, micros = mark_value(wh.newest("intermediate"), "data_observacao", "timestamp_ntz")
            raw = wh.read_since("raw", _day_of(micros - _DAY_MICROS))
            later = raw.filter(_raw_mark_bound(micros)).filter(local_wall_clock("datetime", zone) > mark)
        else:
            raw = wh.read("raw")
            mark, _ = mark_value(wh.read("intermediate"), "data_ingestao", "timestamp")
            later = raw.filter(F.col("ingested_at") > mark)
        sync_stored_layer(wh, "intermediate", INTERMEDIATE_COLUMNS)
        built = intermediate_observations(later, zone, load_ts).checkpoint(eager=True)
        base = wh.touched("intermediate", built)
        wh.rewrite_partitions("intermediate", replace_by_key(base, built))
        inter = wh.read("intermediate")
    if not wh.exists("readings"):
        readings = wh.overwrite("readings", mart_readings(inter), cut_lineage=False, arranged=True)
    else:
        mark, micros = mark_value(wh.newest("readings"), "data_observacao", "timestamp_ntz")
        sync_stored_layer(wh, "readings", READINGS_COLUMNS)
        later = wh.read_since("intermediate", _day_of(micros)).filter(F.col("data_observacao") > mark)
        built = mart_readings(later).checkpoint(eager=True)
        base = wh.touched("readings", built)
        wh.rewrite_partitions("readings", replace_by_key(base, built))
        readings = wh.read("readings")
    wh.publish_view(DAILY_VIEW, mart_daily_city(inter))
    return readings


def refresh_with_fallback(wh: Warehouse, zone: str = DEFAULT_ZONE, load_ts=None, fallback: bool = True) -> DataFrame:
    """Incremental refresh; once, a full refresh when a stored layer lacks a column or relation.

    Any other error, or a second failure, propagates.
    """
    try:
        return refresh_models(wh, zone, load_ts)
    except AnalysisException as e:
        condition = e.getCondition() or ""
        if not fallback or not condition.startswith(MISSING_OBJECT_CONDITIONS):
            raise
        log.warning("incremental refresh failed (%s); running one full refresh", condition)
        return full_refresh(wh, zone, load_ts)


def land_batch(wh: Warehouse, batch_rows: DataFrame) -> None:
    """Keep a landing batch for replay: its rows go to the batch's own folder, replacing a rerun."""
    (
        batch_rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(wh.path("landing"))
    )


def check_batch(batch_rows: DataFrame) -> str | None:
    """The reason a landing batch is held back, or None when it is valid."""
    bad = rejected_batches(normalize_observations(batch_rows)).select("reason").first()
    return None if bad is None else bad["reason"]


def upsert_batch(wh: Warehouse, batch_rows: DataFrame, runs: DataFrame | None = None, run_ts=None) -> int:
    """Normalise, conform, stamp and upsert landing rows into the stored raw layer; returns raw rows after."""
    conformed = conform_raw(normalize_observations(batch_rows))
    stamped = stamp_audit_columns(conformed, runs) if runs is not None else stamp_run(conformed, run_ts)
    winners = latest_per_key(
        stamped.select(*RAW_NAMES, "batch_id", "landed_at", "landing_id"), RAW_KEY, ["batch_id", "landed_at", "landing_id"]
    ).select(RAW_NAMES)
    winners = winners.checkpoint(eager=True)
    wh.rewrite_partitions("raw", upsert(wh.touched("raw", winners), winners))
    return wh.count("raw")


def run_cycle(
    wh: Warehouse,
    batch_rows: DataFrame,
    runs: DataFrame,
    zone: str = DEFAULT_ZONE,
    models: bool = True,
    raise_on_reject: bool = False,
    catalog: bool = False,
) -> CycleReport:
    """One cycle for the landing rows of one batch over a warehouse whose raw layer exists.

    A batch with a NULL required value fails the cycle and changes no layer
    (raising ``BatchRejected`` when asked). The batch is landed first, so it
    can be replayed. With ``catalog`` the layers are published as tables and
    views that every session finds by name.
    """
    report = _run_cycle(wh, batch_rows, runs, zone, models, raise_on_reject)
    if catalog:
        ensure_layers(wh.spark, wh)
        publish_views(wh.spark)
    return report


def _run_cycle(wh: Warehouse, batch_rows: DataFrame, runs: DataFrame, zone: str, models: bool, raise_on_reject: bool) -> CycleReport:
    batch_id = batch_rows.agg(F.max("batch_id")).first()[0]
    land_batch(wh, batch_rows)
    reason = check_batch(batch_rows)
    if reason is not None:
        log.warning("batch %s held back: %s", batch_id, reason)
        if raise_on_reject:
            raise BatchRejected(f"batch {batch_id}: {reason}")
        return CycleReport(batch_id, wh.count("raw"), failed=True, reason=reason)
    raw_rows = upsert_batch(wh, batch_rows, runs)
    if models:
        run = runs.filter(F.col("batch_id") == F.lit(batch_id)).select(F.unix_micros("run_ts").alias("m")).first()
        refresh_with_fallback(wh, zone, F.timestamp_micros(F.lit(run["m"])) if run else None)
    return CycleReport(batch_id, raw_rows)

