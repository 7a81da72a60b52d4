"""One cycle over stored layers: validation, incremental refresh, schema sync and the fallback."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from nimbus.operators.models import intermediate_observations, mart_readings
from nimbus.plans.cycle import BatchRejected, refresh_models, refresh_with_fallback, run_cycle, sync_stored_layer
from nimbus.schemas import READINGS_COLUMNS
from nimbus.sources.tables import Warehouse
from tests.builders import observation, observations, runs

T0 = 1_771_000_000


def _warehouse(spark, name):
    wh = Warehouse.create(spark, name)
    start = observations(spark, [observation(1, 0, T0, 1001, "Alfa", 1771124100, temp=20.0), observation(2, 0, T0 + 1, 1002, "Beta", 1771124100, temp=10.0)])
    from nimbus.plans.history import empty_raw, replay_batches

    raw = replay_batches(spark, start, runs(spark, [0]), empty_raw(spark)).raw
    wh.overwrite("raw", raw)
    refresh_models(wh)
    return wh


def test_cycle_upserts_and_refreshes_incrementally(spark):
    wh = _warehouse(spark, "t-cycle")
    batch = observations(
        spark,
        [
            observation(10, 1, T0 + 100, 1001, "Alfa", 1771124400, temp=22.0),
            observation(11, 1, T0 + 101, 1001, "Alfa", 1771124100, temp=99.0),  # correction at the mark: raw only
        ],
    )
    report = run_cycle(wh, batch, runs(spark, [0, 1]))
    assert not report.failed and report.raw_rows == 3
    assert sorted(r.temperature for r in wh.read("raw").collect()) == [10.0, 22.0, 99.0]
    assert sorted(r.temperatura for r in wh.read("intermediate").collect()) == [10.0, 20.0, 22.0]
    assert sorted(str(r.temperatura_celsius) for r in wh.read("readings").collect()) == ["10.00", "20.00", "22.00"]
    assert spark.table("mart_weather_daily_city").count() >= 2


def test_cycle_with_missing_name_changes_nothing(spark):
    wh = _warehouse(spark, "t-cycle-bad")
    before = sorted(tuple(r) for r in wh.read("raw").collect())
    batch = observations(spark, [observation(20, 1, T0 + 100, 1001, "Alfa", 1771124400), observation(21, 1, T0 + 101, 1003, None, 1771124400)])
    report = run_cycle(wh, batch, runs(spark, [0, 1]))
    assert report.failed and "city_name" in report.reason
    assert sorted(tuple(r) for r in wh.read("raw").collect()) == before
    with pytest.raises(BatchRejected):
        run_cycle(wh, batch, runs(spark, [0, 1]), raise_on_reject=True)


def test_sync_adds_drops_and_retypes_columns(spark):
    wh = _warehouse(spark, "t-sync")
    current = wh.read("readings")
    humidity_before = sorted(r.umidade for r in current.collect())
    drifted = current.drop("nebulosidade").withColumn("obsolete_flag", F.lit("x")).withColumn("umidade", F.col("umidade").cast("bigint"))
    wh.overwrite("readings", drifted)
    synced = sync_stored_layer(wh, "readings", READINGS_COLUMNS)
    assert [(f.name, f.dataType.simpleString()) for f in synced.schema.fields] == [(n, t) for n, t in READINGS_COLUMNS]
    assert synced.where(F.col("nebulosidade").isNotNull()).count() == 0
    assert sorted(r.umidade for r in synced.collect()) == humidity_before


def test_fallback_runs_one_full_refresh_when_a_column_is_missing(spark):
    wh = _warehouse(spark, "t-fallback")
    wh.overwrite("intermediate", intermediate_observations(wh.read("raw")).drop("data_observacao"))
    with pytest.raises(AnalysisException):
        refresh_with_fallback(wh, fallback=False)
    readings = refresh_with_fallback(wh)
    assert readings.count() == 2
    assert "data_observacao" in wh.read("intermediate").columns


def test_first_refresh_builds_missing_layers(spark):
    wh = Warehouse.create(spark, "t-first")
    wh.overwrite("raw", _warehouse(spark, "t-src").read("raw"))
    readings = refresh_models(wh)
    assert readings.count() == 2 and mart_readings(wh.read("intermediate")).count() == 2


def test_scheduled_cycle_equals_the_set_based_step(spark):
    from nimbus.operators.conform import conform_raw, stamp_audit_columns
    from nimbus.operators.incremental import apply_batches
    from nimbus.operators.normalize import normalize_observations
    from nimbus.plans import history, inputs
    from nimbus.schemas import READINGS_NAMES
    from tests.conftest import data_dir

    where = data_dir("sf0.01")
    batch = history.default_batch(spark, where)
    got = history.scheduled_batch_run(spark, where, batch)
    raw0 = inputs.raw_history(spark, where)
    obs = inputs.observations(spark, where).where(F.col("batch_id") == batch)
    stamped = stamp_audit_columns(conform_raw(normalize_observations(obs)), inputs.runs(spark, where))
    inter0 = intermediate_observations(raw0)
    step = apply_batches(raw0, stamped, inter0, mart_readings(inter0))
    cols = [c for c in READINGS_NAMES if c != "data_carga_dw"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == sorted(tuple(r) for r in step.readings.select(cols).collect())


def test_pipeline_from_fetched_responses(spark):
    import datetime as dt
    import json

    from nimbus.plans.pipeline import run_pipeline

    wh = _warehouse(spark, "t-pipeline")
    # Made up for the test: one batch of fetched responses, one good payload, one array of two, one error.
    good = {"id": 1001, "name": "Alfa", "dt": 1771124400, "main": {"temp": 22.5, "humidity": 70}, "weather": [{"main": "Rain"}], "sys": {"country": "BR"}}
    pair = [dict(good, id=1002, name="Beta", dt=1771124700), dict(good, id=1002, name="Beta", dt=1771125000)]
    responses = spark.createDataFrame(
        [
            (1, 1, 1001, dt.datetime(2026, 2, 15, 3, 0), 200, 10, None, json.dumps(good)),
            (2, 1, 1002, dt.datetime(2026, 2, 15, 3, 1), 200, 10, None, json.dumps(pair)),
            (3, 1, 1003, dt.datetime(2026, 2, 15, 3, 2), 500, 10, None, "<html>down</html>"),
        ],
        "response_id bigint, batch_id bigint, city_id bigint, requested_at timestamp, status int, elapsed_ms int, error string, body string",
    )
    report = run_pipeline(wh, responses, runs(spark, [0, 1]))
    assert not report.failed and report.raw_rows == 5
    assert sorted(r.temperatura for r in wh.read("intermediate").collect()) == [10.0, 20.0, 22.5, 22.5, 22.5]
