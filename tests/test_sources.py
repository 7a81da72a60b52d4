"""Sources and sinks: payload files, catalog publication, JDBC round trip."""

import json
import os
import tempfile

from nimbus.operators.models import intermediate_observations, mart_readings
from nimbus.plans.history import empty_raw, replay_batches
from nimbus.sources.catalog import ensure_layers, publish_views
from nimbus.sources.tables import Warehouse
from tests.builders import observation, observations, runs

T0 = 1_771_000_000


def test_layers_published_in_the_catalog(spark):
    wh = Warehouse.create(spark, "t-catalog")
    obs = observations(spark, [observation(1, 1, T0, 1001, "Alfa", 1771124100), observation(2, 1, T0 + 1, 1002, "Beta", 1771124400)])
    raw = replay_batches(spark, obs, runs(spark, [1]), empty_raw(spark)).raw
    raw = wh.overwrite("raw", raw)
    inter = wh.overwrite("intermediate", intermediate_observations(raw))
    wh.overwrite("readings", mart_readings(inter))
    ensure_layers(spark, wh)
    ensure_layers(spark, wh)  # idempotent
    publish_views(spark)
    assert spark.table("raw.weather_observations").count() == 2
    assert spark.table("raw.stg_weather_observations").columns[0] == "id_cidade"
    assert spark.table("mart.mart_weather_readings").count() == 2
    assert spark.sql("SELECT sum(quantidade_leituras) FROM mart.mart_weather_daily_city").first()[0] == 2
    for t in ("mart.mart_weather_readings", "intermediate.int_weather_observations", "raw.weather_observations"):
        spark.sql(f"DROP TABLE IF EXISTS {t}")


def test_fetch_retries_transport_errors_and_server_errors(spark):
    from nimbus.sources.http import fetch_payloads

    def transport(url, timeout):
        # Made up for the test: a weather API that answers per city id.
        from urllib.parse import parse_qs, urlparse

        city = int(parse_qs(urlparse(url).query)["id"][0])
        calls[city] = calls.get(city, 0) + 1
        if city == 1:
            return (None, None, "timed out") if calls[city] < 3 else (200, '{"id": 1}', None)
        if city == 2:
            return 503, "busy", None
        return 404, '{"cod": "404"}', None

    calls = {}
    requests = spark.createDataFrame([(10, 1, "metric"), (20, 2, "metric"), (30, 3, None)], "request_id bigint, city_id bigint, units string")
    got = {r.city_id: r for r in fetch_payloads(requests, "not-a-key", "http://weather.invalid", transport, retries=2, backoff_seconds=0).collect()}
    assert (got[1].status, got[1].attempts, got[1].body) == (200, 3, '{"id": 1}')
    assert (got[2].status, got[2].attempts) == (503, 3)
    assert (got[3].status, got[3].attempts, got[3].error) == (404, 1, None)
    assert all("not-a-key" not in str(r) for r in got.values())


def test_fetch_by_name_never_sends_an_id(spark):
    from nimbus.sources.http import fetch_payloads

    def transport(url, timeout):
        # Made up for the test: answers with the query it was sent, the key aside.
        from urllib.parse import parse_qs, urlparse

        query = parse_qs(urlparse(url).query)
        return 200, f"{query['q'][0]}|{'id' in query}", None

    cities = [(1, 1, None, "São Luís", "BR"), (2, 2, "metric", "Lima, Norte", None), (3, 3, None, " ", "PE"), (4, 4, None, None, None)]
    requests = spark.createDataFrame(cities, "request_id bigint, city_id bigint, units string, city_name string, country string")
    got = {r.city_id: r for r in fetch_payloads(requests, "not-a-key", "http://weather.invalid", transport, by_name=True).collect()}
    assert [got[i].body for i in (1, 2, 3, 4)] == ["São Luís,BR|False", "Lima, Norte|False", None, None]
    assert got[3].error == got[4].error == "no city name" and got[3].attempts == 0
