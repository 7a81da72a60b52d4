"""Properties of the keyed writes on generated batches (values are made up)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nimbus.operators.models import intermediate_observations, mart_daily_city
from nimbus.plans.history import empty_raw, replay_batches
from tests.builders import observation, observations, runs

T0 = 1_771_000_000
BASE = 1_771_124_100

arrival = st.tuples(
    st.integers(min_value=1, max_value=4),  # batch
    st.integers(min_value=0, max_value=50),  # seconds after the batch opens
    st.sampled_from([1001, 1002]),
    st.integers(min_value=0, max_value=30),  # five-minute slot of the observation
    st.integers(min_value=0, max_value=40),
)


def _obs(spark, arrivals):
    rows = [
        observation(i + 1, b, T0 + 100 * b + s, c, "Alfa" if c == 1001 else "Beta", BASE + 300 * slot, temp=float(t))
        for i, (b, s, c, slot, t) in enumerate(arrivals)
    ]
    return observations(spark, rows)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(arrival, min_size=1, max_size=25))
def test_replaying_twice_changes_nothing_and_daily_counts_add_up(spark, arrivals):
    obs = _obs(spark, arrivals)
    rn = runs(spark, range(0, 5))
    once = replay_batches(spark, obs, rn, empty_raw(spark))
    twice = replay_batches(spark, obs, rn, once.raw)
    cols = ["city_id", "datetime", "temperature", "ingested_at", "source_name"]
    assert sorted(tuple(r) for r in once.raw.select(cols).collect()) == sorted(tuple(r) for r in twice.raw.select(cols).collect())
    assert once.raw.count() == len({(c, slot) for _, _, c, slot, _ in arrivals})
    inter = intermediate_observations(once.raw)
    daily = mart_daily_city(inter)
    assert sum(r.quantidade_leituras for r in daily.collect()) == inter.count()


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(arrival, min_size=1, max_size=20))
def test_ingestion_mark_equals_full_refresh(spark, arrivals):
    obs = _obs(spark, arrivals)
    out = replay_batches(spark, obs, runs(spark, range(0, 5)), empty_raw(spark), models=True, mode="ingested")
    full = intermediate_observations(out.raw)
    cols = ["id_cidade", "data_observacao", "temperatura", "data_ingestao"]
    assert sorted(tuple(r) for r in out.intermediate.select(cols).collect()) == sorted(tuple(r) for r in full.select(cols).collect())
