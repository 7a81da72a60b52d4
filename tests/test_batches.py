"""Landing batches through raw and the incremental models: documented cases and a brute-force check."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from nimbus.operators.conform import conform_raw, stamp_audit_columns
from nimbus.operators.incremental import apply_batches
from nimbus.operators.models import intermediate_observations, mart_daily_city
from nimbus.operators.normalize import normalize_observations
from nimbus.plans.history import replay_batches
from nimbus.sources.tables import Warehouse
from tests.builders import empty_raw, observation, observations, runs

T0 = 1_771_000_000

# The documented batch sequence, in arrival order: row, batch, city, name, epoch, temp, min, max, humidity, wind.
SEQUENCE = [
    ("a", 1, 1001, "Alfa", 1771124100, 20, 19, 21, 80, 1),
    ("b", 1, 1001, "Alfa", 1771124400, 22, 21, 23, 70, 2),
    ("c", 2, 1001, "Alfa", 1771124400, 30, 29, 31, 70, None),
    ("d", 2, 1001, "Alfa", 1771124399, 24, 23, 25, 60, None),
    ("e", 2, 1002, "Beta", 1771124400, 10, 9, 11, 50, 4),
    ("f", 2, 1001, "Alfa", 1771124700, 25, 24, 26, 90, 3),
    ("g", 2, 1001, "Alfa", 1771124700, 26, 25, 27, 90, 4),
]


def _sequence(spark):
    rows = [
        observation(i + 1, b, T0 + 10 * i, city, name, epoch, temp=float(t), tmin=float(lo), tmax=float(hi), humidity=float(h), wind=None if w is None else float(w))
        for i, (_, b, city, name, epoch, t, lo, hi, h, w) in enumerate(SEQUENCE)
    ]
    return observations(spark, rows), runs(spark, [1, 2])


def _temps(df, column):
    return sorted(r[0] for r in df.select(column).collect())


def test_sequence_raw_keeps_last_write_and_layer_drops_late_rows(spark):
    obs, rn = _sequence(spark)
    out = replay_batches(spark, obs, rn, empty_raw(spark), models=True)
    assert _temps(out.raw, "temperature") == [10.0, 20.0, 24.0, 26.0, 30.0]  # a, c, d, e, g
    assert _temps(out.intermediate, "temperatura") == [20.0, 22.0, 26.0]  # a, b, g
    daily = {(r.id_cidade, str(r.data_referencia)[:10]): r for r in mart_daily_city(out.intermediate).collect()}
    assert (daily[(1001, "2026-02-14")].media_temperatura, daily[(1001, "2026-02-14")].quantidade_leituras) == (20.0, 1)
    d15 = daily[(1001, "2026-02-15")]
    assert (d15.media_temperatura, d15.temperatura_minima_dia, d15.temperatura_maxima_dia, d15.media_umidade, d15.media_velocidade_vento, d15.quantidade_leituras) == (24.0, 21.0, 27.0, 80.0, 3.0, 2)


def test_full_refresh_and_ingested_mark_match_raw(spark):
    obs, rn = _sequence(spark)
    out = replay_batches(spark, obs, rn, empty_raw(spark), models=True, mode="ingested")
    assert _temps(out.intermediate, "temperatura") == [10.0, 20.0, 24.0, 26.0, 30.0]
    daily = {(r.id_cidade, str(r.data_referencia)[:10]): r for r in mart_daily_city(intermediate_observations(out.raw)).collect()}
    d14 = daily[(1001, "2026-02-14")]
    assert (d14.media_temperatura, d14.temperatura_minima_dia, d14.temperatura_maxima_dia, d14.media_umidade, d14.media_velocidade_vento, d14.quantidade_leituras) == (22.0, 19.0, 25.0, 70.0, 1.0, 2)
    d15 = daily[(1001, "2026-02-15")]
    assert (d15.media_temperatura, d15.temperatura_minima_dia, d15.temperatura_maxima_dia, d15.media_velocidade_vento) == (28.0, 25.0, 31.0, 4.0)
    assert daily[(1002, "2026-02-15")].quantidade_leituras == 1


def test_batch_by_batch_writes_equal_one_step(spark):
    obs, rn = _sequence(spark)
    one = replay_batches(spark, obs, rn, empty_raw(spark), models=True, warehouse=Warehouse.create(spark, "t-one"))
    each = replay_batches(spark, obs, rn, empty_raw(spark), models=True, warehouse=Warehouse.create(spark, "t-each"), batches_per_step=1)
    assert _temps(one.raw, "temperature") == _temps(each.raw, "temperature")
    assert _temps(one.intermediate, "temperatura") == _temps(each.intermediate, "temperatura") == [20.0, 22.0, 26.0]


def test_batch_with_missing_required_value_is_held_back(spark):
    obs, rn = _sequence(spark)
    bad = observations(spark, [observation(99, 2, T0 + 999, 1003, None, 1771124400)])
    out = replay_batches(spark, obs.unionByName(bad), rn, empty_raw(spark), models=True)
    assert _temps(out.raw, "temperature") == [20.0, 22.0]  # batch 2 wrote nothing
    assert [r.batch_id for r in out.held_back.collect()] == [2]


# ---------------------------------------------------------------------------
# Brute force: apply batches one by one in plain Python and compare.

ZONE = ZoneInfo("America/Sao_Paulo")


def _local(epoch):
    return dt.datetime.fromtimestamp(epoch, ZONE).replace(tzinfo=None)


def _brute_force(history, arrivals, mode):
    """raw: key -> (temp, ingested); layer: list of (chave, epoch, temp, ingested, batch)."""
    raw = {k: v for k, v in history.items()}
    layer = [((c, _local(e)), e, t, ing) for (c, e), (t, ing) in raw.items()]
    for b in sorted({a[1] for a in arrivals}):
        rows = [a for a in arrivals if a[1] == b]
        win = {}
        for landing, _, landed, city, epoch, temp in sorted(rows, key=lambda r: (r[2], r[0])):
            win[(city, epoch)] = temp
        run_ts = 10_000 + b
        for k, t in win.items():
            raw[k] = (t, run_ts)
        if mode == "observed":
            mark = max((_local(e) for _, e, _, _ in layer), default=dt.datetime(1900, 1, 1))
            new = [(k, v) for k, v in raw.items() if _local(k[1]) > mark]
        else:
            mark = max((ing for *_, ing in layer), default=-1)
            new = [(k, v) for k, v in raw.items() if v[1] > mark]
        keys = {(c, _local(e)) for (c, e), _ in new}
        layer = [row for row in layer if row[0] not in keys] + [((c, _local(e)), e, t, ing) for (c, e), (t, ing) in new]
    return raw, layer


def test_set_based_step_equals_batch_by_batch(spark):
    rng = random.Random(7)
    base = 1_550_360_000  # around a repeated daylight-saving hour
    for trial in range(3):
        history = {(c, base + 600 * rng.randrange(0, 12)): (float(rng.randrange(100)), 5_000) for c in (1, 2) for _ in range(4)}
        arrivals = []
        for i in range(40):
            b = rng.randrange(1, 7)
            arrivals.append((i, b, 100 * b + rng.randrange(50), rng.choice((1, 2)), base + 600 * rng.randrange(0, 20), float(rng.randrange(100))))
        obs = observations(spark, [observation(l, b, T0 + landed, c, "X", e, temp=t) for l, b, landed, c, e, t in arrivals])
        rn = spark.createDataFrame([(b, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=10_000 + b)) for b in range(1, 7)], "batch_id bigint, run_ts timestamp")
        raw0 = spark.createDataFrame(
            [(c, "X", "BR", dt.datetime(1970, 1, 1) + dt.timedelta(seconds=e), t, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ing)) for (c, e), (t, ing) in history.items()],
            "city_id bigint, city_name string, country string, datetime timestamp, temperature double, ingested_at timestamp",
        )
        raw0 = empty_raw(spark).unionByName(raw0, allowMissingColumns=True).withColumn("source_name", F.lit("manual_backfill"))
        arrivals_for_python = [(l, b, landed, c, e, t) for l, b, landed, c, e, t in arrivals]
        for mode in ("observed", "ingested"):
            want_raw, want_layer = _brute_force(history, arrivals_for_python, mode)
            stamped = stamp_audit_columns(conform_raw(normalize_observations(obs)), rn)
            step = apply_batches(raw0, stamped, intermediate_observations(raw0, load_ts=dt.datetime(1970, 1, 1)), mode=mode)
            got_raw = {(r.city_id, int(r.datetime.replace(tzinfo=dt.timezone.utc).timestamp())): r.temperature for r in step.raw.collect()}
            assert got_raw == {k: v[0] for k, v in want_raw.items()}, (trial, mode)
            got_layer = sorted((r.id_cidade, str(r.data_observacao), r.temperatura) for r in step.intermediate.collect())
            want = sorted((c, str(loc), t) for (c, loc), _, t, _ in want_layer)
            assert got_layer == want, (trial, mode)
