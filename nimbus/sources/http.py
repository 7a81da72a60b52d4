"""Fetch the current weather of requested cities, on the executors, with timeout and bounded retries.

Requests are rows; ``mapInPandas`` runs the calls inside tasks, so fetching
scales with the number of partitions. The transport is injectable (a real
HTTP client by default). The API key is only placed into the URL inside the
task and never stored: outputs hold the status, body and error text only.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# transport(url, timeout_seconds) -> (status or None, body or None, error text or None)
Transport = Callable[[str, float], tuple]

FETCH_SCHEMA = (
    "request_id bigint, city_id bigint, requested_at timestamp, status int, elapsed_ms int, "
    "error string, body string, attempts int"
)
RETRY_STATUSES = {429, 500, 502, 503, 504}


def http_transport(url: str, timeout: float) -> tuple:
    """GET ``url``: (status, body text, None), or (None, None, error) when no response came."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace"), None
    except Exception as e:
        # The error's text may hold the url, and with it the key.
        return None, None, type(e).__name__


def current_weather_url(base_url: str, city_id: int, units: str, api_key: str, place: str | None = None) -> str:
    """The request for a city's current weather: by its id, or by ``place`` ("name" or "name,country")."""
    city = {"id": int(city_id)} if place is None else {"q": place}
    return f"{base_url}?{urllib.parse.urlencode({**city, 'units': units, 'appid': api_key})}"


def fetch_payloads(
    requests: DataFrame,
    api_key: str,
    base_url: str,
    transport: Transport = http_transport,
    timeout: float = 10.0,
    retries: int = 2,
    backoff_seconds: float = 1.0,
    in_flight: int = 8,
    by_name: bool = False,
) -> DataFrame:
    """One row per request (``request_id``, ``city_id``, ``units``): status, body, error and attempts.

    ``by_name`` asks for ``city_name`` and, where it is known, ``country`` instead of the id. A request without a name is
    not sent and gets an error.

    A transport error, 429 or 5xx is retried up to ``retries`` times with
    linear backoff; the last outcome is kept. Nothing raises. Requests are
    spread over all cores, and each task keeps ``in_flight`` of them open.
    """

    def one(request: tuple) -> tuple:
        rid, cid, units, place = request
        started = pd.Timestamp.now(tz="UTC")
        if by_name and not place:
            return rid, cid, started, None, 0, "no city name", None, 0
        url = current_weather_url(base_url, cid, units or "metric", api_key, place)
        attempts = 0
        while True:
            attempts += 1
            t0 = time.monotonic()
            status, body, error = transport(url, timeout)
            elapsed = int((time.monotonic() - t0) * 1000)
            if attempts > retries or (status is not None and status not in RETRY_STATUSES):
                return rid, cid, started, status, elapsed, error, body, attempts
            time.sleep(backoff_seconds * attempts)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(in_flight) as pool:
            for pdf in batches:
                out = list(pool.map(one, zip(pdf["request_id"], pdf["city_id"], pdf["units"], pdf["place"])))
                yield pd.DataFrame(
                    out, columns=["request_id", "city_id", "requested_at", "status", "elapsed_ms", "error", "body", "attempts"]
                ).astype({"status": "Int32", "elapsed_ms": "Int32", "attempts": "Int32"})

    spread = requests.repartition(requests.sparkSession.sparkContext.defaultParallelism)
    name, country = F.trim("city_name"), F.nullif(F.trim("country"), F.lit(""))
    place = F.when(name != "", F.concat_ws(",", name, country)) if by_name else F.lit(None)
    asked = spread.select("request_id", "city_id", F.col("units").cast("string"), place.cast("string").alias("place"))
    return asked.mapInPandas(fetch, FETCH_SCHEMA)
