"""History jobs: landing batches replayed through raw and the incremental models.

Every job here treats the landing history as one set of batches applied in
``batch_id`` order (see ``apply_batches``): one plan per step instead of one
per batch. ``batches_per_step`` splits a replay into consecutive ranges of
batches, writing the layers after each range; one batch per step is the
literal batch-by-batch schedule and gives the same layers.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.conform import rejected_batches
from nimbus.operators.incremental import (
    apply_batches,
    first_build_and_added,
    keep_last_batch,
    stored_and_arrived,
    upsert_side_by_side,
)
from nimbus.operators.models import intermediate_observations
from nimbus.operators.upsert import replace_by_key, upsert
from nimbus.plans import inputs
from nimbus.schemas import DEFAULT_ZONE, RAW_COLUMNS, RAW_KEY, RAW_NAMES, ddl
from nimbus.session import pin_utc
from nimbus.sources.catalog import published_objects
from nimbus.sources.tables import Warehouse

log = logging.getLogger("nimbus")


@dataclass
class Replay:
    raw: DataFrame
    intermediate: DataFrame | None
    held_back: DataFrame


def empty_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ddl(RAW_COLUMNS))


def replay_batches(
    spark: SparkSession,
    observations: DataFrame,
    runs: DataFrame,
    raw_start: DataFrame,
    models: bool = False,
    mode: str = "observed",
    zone: str = DEFAULT_ZONE,
    warehouse: Warehouse | None = None,
    batches_per_step: int | None = None,
    load_ts=None,
) -> Replay:
    """Apply every valid landing batch, in ``batch_id`` order, to ``raw_start``.

    With ``models`` the intermediate layer starts as a first build over
    ``raw_start`` and takes one incremental step per batch. With a
    ``warehouse`` the layers are written after each step (touched partitions
    only) and held-back batches go to its ``quarantine``; the returned layers
    are then read back from storage.
    """
    from nimbus.operators.conform import conform_raw, stamp_audit_columns
    from nimbus.operators.normalize import normalize_observations

    pin_utc(spark)
    normalized = normalize_observations(observations)
    held = rejected_batches(normalized)
    stamped = stamp_audit_columns(conform_raw(normalized), runs)
    raw = raw_start.select(RAW_NAMES)
    inter = intermediate_observations(raw, zone, load_ts) if models else None
    if warehouse is not None:
        warehouse.overwrite("quarantine", held, cut_lineage=False)

    if batches_per_step is None and warehouse is None:
        res = apply_batches(raw, stamped, inter, None, mode, zone)
        raw, inter = res.raw, res.intermediate
    elif batches_per_step is None:
        # Each layer is written once: its stored rows and all arrivals are shuffled once, as the layer is stored, and merged there.
        def write(layer: str, rows: DataFrame, merge: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
            return warehouse.overwrite(layer, merge(warehouse.arrange(layer, rows), warehouse.place_columns(layer, rows)), cut_lineage=False)

        start, raw = raw, write("raw", stored_and_arrived(raw, stamped), upsert_side_by_side)
        if models:
            inter = write("intermediate", first_build_and_added(start, stamped, mode, zone, load_ts), keep_last_batch)
    else:
        if warehouse is not None:
            raw = warehouse.overwrite("raw", raw)
            if inter is not None:
                inter = warehouse.overwrite("intermediate", inter)
        bounds = stamped.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
        steps = [] if bounds["lo"] is None else [
            (lo, lo + batches_per_step - 1) for lo in range(bounds["lo"], bounds["hi"] + 1, batches_per_step)
        ]
        for step in steps:
            part = stamped.filter(F.col("batch_id").between(*step))
            res = apply_batches(raw, part, inter, None, mode, zone)
            if warehouse is None:
                raw, inter = res.raw, res.intermediate
                continue
            # Materialise the step's changes before any layer they were computed from is rewritten.
            raw_changes = res.raw_batch.checkpoint(eager=True)
            inserted = res.inserted_intermediate.checkpoint(eager=True) if res.inserted_intermediate is not None else None
            warehouse.rewrite_partitions("raw", upsert(warehouse.touched("raw", raw_changes), raw_changes))
            if inter is not None and inserted is not None:
                base = warehouse.touched("intermediate", inserted)
                warehouse.rewrite_partitions("intermediate", replace_by_key(base, inserted))
            raw = warehouse.read("raw")
            inter = warehouse.read("intermediate") if inter is not None else None
    if warehouse is not None:
        warehouse.count("raw")
    return Replay(raw=raw, intermediate=inter, held_back=held)


def final_raw(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The raw layer after all valid batches, as one lazy plan (nothing written).

    With ``columns`` only those raw columns (plus the key) are carried through
    the replay, so the scans read only them; the other raw columns come back
    as typed NULLs and keep the layout.
    """
    if columns is None:
        return replay_batches(
            spark, inputs.observations(spark, data_dir), inputs.runs(spark, data_dir), inputs.raw_history(spark, data_dir)
        ).raw
    keep = [c for c in RAW_NAMES if c in RAW_KEY or c in columns]
    stamped = inputs.stamped(spark, data_dir)
    stamped = stamped.select(*keep, *[c for c in ("batch_id", "landed_at", "landing_id") if c not in keep])
    raw = apply_batches(inputs.raw_history(spark, data_dir).select(keep), stamped).raw
    return raw.select([F.col(n) if n in keep else F.lit(None).cast(t).alias(n) for n, t in RAW_COLUMNS])


def raw_after_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw history with every valid landing batch upserted in order; written, then read back."""
    wh = Warehouse.create(spark, "raw-after-all-batches")
    return replay_batches(
        spark, inputs.observations(spark, data_dir), inputs.runs(spark, data_dir), inputs.raw_history(spark, data_dir), warehouse=wh
    ).raw


def replay_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery: rebuild raw from the landing history alone, ignoring any stored raw table."""
    wh = Warehouse.create(spark, "replay-landing")
    return replay_batches(
        spark, inputs.observations(spark, data_dir), inputs.runs(spark, data_dir), empty_raw(spark), warehouse=wh
    ).raw


def incremental_history(spark: SparkSession, data_dir: str, mode: str = "observed") -> DataFrame:
    """Replay every batch through raw and the incremental intermediate model; the final layer."""
    wh = Warehouse.create(spark, f"incremental-history-{mode}")
    return replay_batches(
        spark,
        inputs.observations(spark, data_dir),
        inputs.runs(spark, data_dir),
        inputs.raw_history(spark, data_dir),
        models=True,
        mode=mode,
        warehouse=wh,
    ).intermediate


def incremental_history_by_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``incremental_history`` but marking on ingestion time, so late rows and corrections are kept."""
    return incremental_history(spark, data_dir, mode="ingested")


def batch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: rows received, held back or not, keys inserted or overwritten, raw size after.

    Set-based: a key is new in the first valid batch that holds it unless the
    stored history has it; raw size after a batch is the stored size plus a
    running sum of inserts (two-level prefix sum over batches).
    """
    from nimbus.operators.incremental import prefix_sum

    pin_utc(spark)
    obs = inputs.normalized(spark, data_dir)
    per_batch = obs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("city_id").isNull() | F.col("city_name").isNull() | F.col("datetime").isNull()) > 0).alias("failed"),
    )
    valid_keys = (
        obs.join(per_batch.filter("failed").select("batch_id"), "batch_id", "left_anti")
        .select("batch_id", *RAW_KEY)
        .distinct()
    )
    history = inputs.raw_history(spark, data_dir).select(*RAW_KEY).distinct()
    first_seen = valid_keys.groupBy(*RAW_KEY).agg(F.min("batch_id").alias("first_batch"))
    new_keys = first_seen.join(history, RAW_KEY, "left_anti")
    inserted = new_keys.groupBy(F.col("first_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("inserted"))
    touched = valid_keys.groupBy("batch_id").agg(F.count(F.lit(1)).alias("keys"))
    summary = (
        per_batch.join(touched, "batch_id", "left")
        .join(inserted, "batch_id", "left")
        .select(
            "batch_id",
            "rows",
            "failed",
            F.when(F.col("failed"), 0).otherwise(F.coalesce("inserted", F.lit(0))).cast("bigint").alias("inserted"),
            F.when(F.col("failed"), 0)
            .otherwise(F.coalesce("keys", F.lit(0)) - F.coalesce("inserted", F.lit(0)))
            .cast("bigint")
            .alias("overwritten"),
        )
    )
    base = history.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    running = prefix_sum(summary, "inserted", "inserted_so_far")
    run_ts = inputs.runs(spark, data_dir).select("batch_id", "run_ts")
    return running.join(run_ts, "batch_id", "left").select(
        "batch_id",
        "run_ts",
        "rows",
        "failed",
        "inserted",
        "overwritten",
        (F.lit(base) + F.col("inserted_so_far")).cast("bigint").alias("raw_rows"),
    )


def correction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key that arrived more than once: arrivals, distinct payload versions and the winning arrival."""
    rows = inputs.conformed(spark, data_dir)
    payload = [c for c in RAW_NAMES[:28] if c not in RAW_KEY]
    versions = rows.groupBy(*RAW_KEY, F.struct(*payload).alias("_v")).agg(F.count(F.lit(1)).alias("n"))
    version_counts = versions.groupBy(*RAW_KEY).agg(F.count(F.lit(1)).alias("versions"))
    per_key = rows.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.max_by("landing_id", F.struct("landed_at", "landing_id")).alias("winner_landing_id"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_key.filter("arrivals > 1").join(version_counts, RAW_KEY).select(
        *RAW_KEY, "arrivals", "versions", "winner_landing_id", "first_landed", "last_landed"
    )


def city_identity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose reported (name, country) pair changes across observations."""
    rows = inputs.conformed(spark, data_dir)
    pairs = rows.groupBy("city_id", "city_name", "country").agg(
        F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen")
    )
    per_city = pairs.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set("city_name")).alias("names"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_city.filter("variants > 1")


# ---------------------------------------------------------------------------
# Reports over the layers after all batches (full refresh of the models).


# Raw columns each report over the final layers reads.
DAILY_INPUTS = ["city_name", "country", "temperature", "temp_min", "temp_max", "humidity", "wind_speed"]


def _models_after_all_batches(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, columns: list[str] | None = None
) -> dict[str, DataFrame]:
    from nimbus.operators import models as m

    raw = final_raw(spark, data_dir, columns)
    inter = m.intermediate_observations(raw, zone)
    return {
        "raw": raw,
        "staging": m.staging_observations(raw),
        "intermediate": inter,
        "readings": m.mart_readings(inter),
        "daily": m.mart_daily_city(inter),
    }


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every layer after a full load."""
    from nimbus.operators.quality import layer_counts as counts

    return counts(_models_after_all_batches(spark, data_dir, columns=DAILY_INPUTS))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest rows of the readings layer."""
    from nimbus.operators.reports import newest, observation_order

    readings = _models_after_all_batches(spark, data_dir, columns=["city_name", "temperature", "humidity"])["readings"]
    return newest(readings, observation_order(), 20, ["id_cidade", "cidade", "data_observacao", "temperatura_celsius", "umidade"])


def latest_intermediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest rows of the intermediate layer."""
    from nimbus.operators.reports import newest, observation_order

    inter = _models_after_all_batches(spark, data_dir, columns=["city_name", "temperature"])["intermediate"]
    return newest(inter, observation_order(), 20, ["id_cidade", "cidade", "data_observacao", "temperatura"])


def latest_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest local observation times of the readings layer, raw and formatted."""
    from nimbus.operators.reports import newest, observation_order

    readings = _models_after_all_batches(spark, data_dir, columns=[])["readings"]
    return newest(readings, observation_order(), 5, ["data_observacao", "data_observacao_formatada"])


def latest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest rows of the daily per-city mart."""
    from nimbus.operators.reports import daily_order, newest
    from nimbus.schemas import DAILY_NAMES

    daily = _models_after_all_batches(spark, data_dir, columns=DAILY_INPUTS)["daily"]
    return newest(daily, daily_order(), 20, DAILY_NAMES)


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest reading of each city after all batches."""
    from nimbus.operators.reports import latest_per_city as board

    return board(final_raw(spark, data_dir, ["city_name", "country", "weather_main", "temperature", "humidity", "wind_speed"]))


def daily_city_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per city over the complete raw history after all batches."""
    return _models_after_all_batches(spark, data_dir, columns=DAILY_INPUTS)["daily"]


def grain_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grain keys shared by several instants of one city (a repeated daylight-saving hour)."""
    from nimbus.operators.reports import grain_key_collisions as collisions

    return collisions(final_raw(spark, data_dir, []))


def late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose current version never reached the incrementally maintained intermediate layer."""
    from nimbus.operators.reports import rows_missing_from_layer

    replay = replay_batches(
        spark, inputs.observations(spark, data_dir), inputs.runs(spark, data_dir), inputs.raw_history(spark, data_dir), models=True
    )
    return rows_missing_from_layer(replay.raw, replay.intermediate)


def full_refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both incremental layers from the raw layer after all batches; returns the readings layer."""
    from nimbus.plans.cycle import full_refresh

    wh = Warehouse.create(spark, "full-refresh")
    wh.overwrite("raw", final_raw(spark, data_dir), cut_lineage=False)
    return full_refresh(wh)


def replace_by_key_query(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Delete-then-insert by grain key of every upserted raw row's image into the first-build layer."""
    from nimbus.operators import models as m

    start = inputs.raw_history(spark, data_dir)
    step = apply_batches(start, inputs.stamped(spark, data_dir))
    target = m.intermediate_observations(start, zone)
    incoming = m.intermediate_observations(step.raw_batch, zone)
    return replace_by_key(target, incoming)


# ---------------------------------------------------------------------------
# One cycle for one batch over the stored history.


def default_batch(spark: SparkSession, data_dir: str) -> int:
    """The greatest landing batch id."""
    return inputs.observations(spark, data_dir).agg(F.max("batch_id")).first()[0]


def _cycle(spark: SparkSession, data_dir: str, batch_id: int | None, models: bool, raise_on_reject: bool = False, catalog: bool = False):
    from nimbus.plans.cycle import refresh_models, run_cycle

    batch_id = default_batch(spark, data_dir) if batch_id is None else batch_id
    wh = Warehouse.create(spark, f"cycle-{batch_id}")
    wh.overwrite("raw", inputs.raw_history(spark, data_dir).select(RAW_NAMES), cut_lineage=False)
    if models:
        refresh_models(wh)
    obs = inputs.observations(spark, data_dir).filter(F.col("batch_id") == F.lit(batch_id))
    report = run_cycle(wh, obs, inputs.runs(spark, data_dir), models=models, raise_on_reject=raise_on_reject, catalog=catalog)
    return wh, report


def upsert_raw(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Insert or overwrite one landing batch in the stored raw layer; the last arrival wins."""
    wh, _ = _cycle(spark, data_dir, batch_id, models=False)
    return wh.read("raw")


def etl_to_raw_run(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Standalone extract-transform-load of one batch into raw; a held-back batch raises."""
    wh, _ = _cycle(spark, data_dir, batch_id, models=False, raise_on_reject=True)
    return wh.read("raw")


def incremental_intermediate(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """One incremental run of the intermediate layer after one batch's upsert."""
    wh, _ = _cycle(spark, data_dir, batch_id, models=True)
    return wh.read("intermediate")


def incremental_readings(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """One incremental run of the readings layer, with its own high-water mark."""
    wh, _ = _cycle(spark, data_dir, batch_id, models=True)
    return wh.read("readings")


def scheduled_batch_run(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """One scheduled cycle: land and validate a batch, upsert raw, refresh intermediate and readings."""
    wh, report = _cycle(spark, data_dir, batch_id, models=True, catalog=True)
    log.info("cycle for batch %s: failed=%s raw rows=%d", report.batch_id, report.failed, report.raw_rows)
    return wh.read("readings")


def catalog_after_run(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The warehouse's tables and views as another session finds them by name right after a scheduled cycle, with their row counts."""
    _cycle(spark, data_dir, batch_id, models=True, catalog=True)
    return published_objects(spark)


def daily_mark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and local day: readings a full refresh holds, readings the incremental layer holds, and the gap.

    The incremental models' global mark drops late rows and corrections; this
    sizes that loss per day so an operator knows when a full refresh is due.
    """
    from nimbus.operators import models as m

    replay = replay_batches(
        spark, inputs.observations(spark, data_dir), inputs.runs(spark, data_dir), inputs.raw_history(spark, data_dir), models=True
    )
    full = m.intermediate_observations(replay.raw).groupBy("id_cidade", "data_referencia").agg(F.count(F.lit(1)).alias("full_readings"))
    inc = replay.intermediate.groupBy("id_cidade", "data_referencia").agg(F.count(F.lit(1)).alias("incremental_readings"))
    both = full.join(inc, ["id_cidade", "data_referencia"], "full_outer")
    return both.select(
        "id_cidade",
        "data_referencia",
        F.coalesce("full_readings", F.lit(0)).alias("full_readings"),
        F.coalesce("incremental_readings", F.lit(0)).alias("incremental_readings"),
        (F.coalesce("full_readings", F.lit(0)) - F.coalesce("incremental_readings", F.lit(0))).alias("missing_readings"),
    )
