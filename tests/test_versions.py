"""Versions of the layers, replay steps and upkeep jobs against literal replays."""

import pytest
from pyspark.sql import functions as F

from nimbus.operators.versions import as_of
from nimbus.plans import inputs
from nimbus.plans.history import catalog_after_run, final_raw, full_refresh_models, replay_batches, scheduled_batch_run, upsert_raw
from nimbus.plans.upkeep import intermediate_by_city_zone, recover_failed_batches
from nimbus.plans.versions import batch_replay_steps, raw_row_versions
from nimbus.schemas import RAW_NAMES
from tests.conftest import data_dir

SMALL = "sf0.001"


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.select([c for c in df.columns if c not in drop]).collect()), key=str)


def _until(spark, folder, batch, models=False):
    """A replay that knows only the batches up to the given one."""
    seen = inputs.observations(spark, folder).where(F.col("batch_id") <= batch)
    return replay_batches(spark, seen, inputs.runs(spark, folder), inputs.raw_history(spark, folder), models=models)


@pytest.mark.parametrize("folder", [SMALL, "odd"])
def test_raw_can_be_read_as_of_any_batch(spark, folder):
    folder = data_dir(folder)
    versions = raw_row_versions(spark, folder)
    middle = inputs.observations(spark, folder).agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    assert _rows(as_of(versions, middle).select(RAW_NAMES)) == _rows(_until(spark, folder, middle).raw)
    assert _rows(versions.where("replaced_by is null").select(RAW_NAMES)) == _rows(final_raw(spark, folder))


def test_replay_steps_count_the_layers_after_each_step(spark):
    folder = data_dir(SMALL)
    steps = batch_replay_steps(spark, folder, 200).orderBy("step").collect()
    ids = sorted(r[0] for r in inputs.observations(spark, folder).select("batch_id").distinct().collect())
    cut = [ids[i : i + 200] for i in range(0, len(ids), 200)]
    assert [(s.step, s.first_batch_id, s.last_batch_id, s.batches) for s in steps] == [(i, c[0], c[-1], len(c)) for i, c in enumerate(cut, 1)]
    assert sum(s.failed for s in steps) == inputs.held_back(spark, folder).count()
    for step in (steps[len(steps) // 2], steps[-1]):
        replay = _until(spark, folder, step.last_batch_id, models=True)
        assert (step.raw_rows, step.intermediate_rows) == (replay.raw.count(), replay.intermediate.count())


def test_each_city_has_its_own_local_time(spark):
    folder = data_dir(SMALL)
    got = intermediate_by_city_zone(spark, folder)
    fixed = full_refresh_models(spark, folder)
    assert got.count() == fixed.count()
    zones = inputs.read_table(spark, folder, "cities").select(F.col("city_id").alias("id_cidade"), "zone")
    ours = zones.where("zone = 'America/Sao_Paulo'")
    keys = ["chave_grao_clima", "data_observacao", "hora_do_dia"]
    assert _rows(got.join(ours, "id_cidade", "left_semi").select(keys)) == _rows(fixed.join(ours, "id_cidade", "left_semi").select(keys))
    # Elsewhere the wall clock is that of the city's zone.
    raw = final_raw(spark, folder).select(F.col("city_id").alias("id_cidade"), "datetime").join(zones.where("zone <> 'America/Sao_Paulo' and zone like '%/%'"), "id_cidade")
    want = raw.select("id_cidade", F.from_utc_timestamp("datetime", F.col("zone")).cast("string"))
    assert _rows(got.join(raw.select("id_cidade").distinct(), "id_cidade", "left_semi").select("id_cidade", F.col("data_observacao").cast("string"))) == _rows(want)


def test_failed_batches_give_their_complete_rows(spark):
    folder = data_dir("odd")
    got = recover_failed_batches(spark, folder)
    failed = {r.batch_id for r in inputs.held_back(spark, folder).collect()}
    complete = inputs.normalized(spark, folder).where("city_id is not null and city_name is not null and datetime is not null")
    want = {(r.city_id, r.datetime): r.last[2] for r in complete.groupBy("city_id", "datetime").agg(F.max(F.struct("landed_at", "landing_id", "batch_id")).alias("last")).collect()}
    rows = {(r.city_id, r.datetime): r.recovered_from for r in got.collect()}
    assert failed and len(rows) == got.count()
    assert {k: b for k, b in rows.items() if b is not None} == {k: b for k, b in want.items() if b in failed}
    untouched = got.where("recovered_from is null").drop("recovered_from")
    assert set(_rows(untouched)) <= set(_rows(final_raw(spark, folder)))


def test_another_session_finds_the_warehouse_after_a_cycle(spark):
    folder = data_dir(SMALL)
    found = {f"{r.schema_name}.{r.object_name}": (r.kind, r.row_count) for r in catalog_after_run(spark, folder).collect()}
    raw = upsert_raw(spark, folder).count()
    readings = scheduled_batch_run(spark, folder)
    assert found["raw.weather_observations"] == ("table", raw) and found["raw.stg_weather_observations"] == ("view", raw)
    assert found["mart.mart_weather_readings"] == ("table", readings.count()) == found["intermediate.int_weather_observations"]
    days = readings.select("id_cidade", "cidade", "pais", "data_referencia").distinct().count()
    assert found["mart.mart_weather_daily_city"] == ("view", days)
