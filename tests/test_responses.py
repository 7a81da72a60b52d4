"""Fetched responses: classification, landing, typed parsing and drift reports on made-up bodies."""

import datetime as dt
import json

# Made up for the test: response bodies as a weather API might send them, good and bad.
BODIES = [
    (1, 200, None, '{"id": 7, "dt": 100, "name": "A"}', True, 1),
    (2, 200, None, '  [{"id": 8, "dt": 200}, {"id": 9, "dt": 300, "rain": {"1h": 0.5}}]\n', True, 2),
    (3, 200, None, "{}", False, 0),
    (4, 200, None, "[]", False, 0),
    (5, 200, None, "<html>oops</html>", False, 0),
    (6, 200, None, '{"id": 1, "dt":', False, 0),
    (7, 401, None, '{"cod": 401, "message": "Invalid API key"}', False, 0),
    (8, None, "timed out", None, False, 0),
    (9, 200, None, None, False, 0),
    (10, 200, None, " \t\n ", False, 0),
    (11, 200, None, '[{"id": 1}, {}]', False, 0),
    (12, 200, None, "[1, 2]", False, 0),
    (13, 200, None, '{"id": "7", "dt": 1.5, "name": 5, "main": {"temp": 20, "pressure": 1012.6}, "weather": [{"id": 2.5, "main": 3, "description": "caf\\u00e9"}]}', True, 1),
]


def _responses(spark):
    rows = [(rid, rid // 5, 100 + rid, dt.datetime(2019, 1, 1, 0, rid), status, 10, err, body) for rid, status, err, body, _, _ in BODIES]
    return spark.createDataFrame(
        rows,
        "response_id bigint, batch_id bigint, city_id bigint, requested_at timestamp, status int, elapsed_ms int, error string, body string",
    )


def _leaves(obj, prefix=""):
    out = set()
    for k, v in obj.items():
        p = f"{prefix}{k}"
        if isinstance(v, dict):
            out |= _leaves(v, p + ".")
        elif k == "weather" and prefix == "" and isinstance(v, list):
            for e in v:
                out |= _leaves(e, p + "[].") if isinstance(e, dict) else {p + "[]"}
        else:
            out.add(p)
    return out


def test_fetch_outcomes_per_city_match_a_plain_count(spark):
    from nimbus.plans.fetching import fetch_outcomes_by_city
    from nimbus.sources.tables import Warehouse as _W

    wh = _W.create(spark, "t-outcomes")
    _responses(spark).write.parquet(wh.path("responses.parquet"))
    got = {r.city_id: (r.requests, r.accepted, r.rejected, r.transport_errors, r.last_accepted_at) for r in fetch_outcomes_by_city(spark, wh.root).collect()}
    want = {}
    for rid, status, _, _, accepted, _ in BODIES:
        city, at = 100 + rid, dt.datetime(2019, 1, 1, 0, rid)
        n, a, r, t, last = want.get(city, (0, 0, 0, 0, None))
        want[city] = (n + 1, a + accepted, r + (not accepted), t + (status is None), at if accepted else last)
    assert got == want
