"""Polling the weather services for every location.

The location list is a DataFrame; it is spread over tasks and each task
sends its locations' requests from ``mapInArrow``, so polling grows with
the cluster instead of one thread per location on one machine.  A task holds the
answers of few requests at a time, however many locations it has.  The HTTP
call is injectable (``fetcher``) for tests and other transports.  The
access key is appended inside the task and never lands in a column.
"""

from __future__ import annotations

import json
import math
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle as _cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.responses import request_address
from stratus.schemas import FORECAST_MEASURES
from stratus.sources.recorded import Playback, with_recorded

Fetcher = Callable[[str], tuple]

# Column types in Spark's and in Arrow's terms.
TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
         "timestamp": pa.timestamp("us", "UTC"), "array<double>": pa.list_(pa.float64())}
RESPONSE_COLUMNS = {"location_id": "long", "city_name": "string", "lat": "double", "lon": "double",
                    "fetched_at": "timestamp", "status": "int", "body": "string"}
BLOCK_COLUMNS = {"location_id": "long", "city_name": "string", "fetched_at": "timestamp", "start_s": "long",
                 "end_s": "long", "step_s": "long", **dict.fromkeys(FORECAST_MEASURES, "array<double>")}

# Hourly forecast service and its request settings: the twelve variables in
# request order, the time zone of the day boundaries, retries and backoff.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
FORECAST_TIMEZONE = "Asia/Bangkok"
FORECAST_RETRIES = 5
FORECAST_BACKOFF_S = 0.2
# Requests in flight per task; polling is I/O bound.
CONCURRENT_REQUESTS = 16
# Requests whose answers a task holds at a time.
HELD_REQUESTS = 256


def http_get(url: str, timeout_s: float = 10.0) -> tuple[int | None, str | None]:
    """(status, body); (None, None) when no answer came back."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, OSError, ValueError):
        return None, None


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _send_all(requests: DataFrame, one: Callable[[dict], dict | None], columns: dict[str, str]) -> DataFrame:
    """What ``one`` returns for each request row, without the Nones; up to ``CONCURRENT_REQUESTS`` run at once in a task."""
    def poll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=CONCURRENT_REQUESTS) as pool:
            for batch in batches:
                for at in range(0, batch.num_rows, HELD_REQUESTS):
                    out = [x for x in pool.map(one, batch.slice(at, HELD_REQUESTS).to_pylist()) if x is not None]
                    # NaN counts as null.
                    yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in out], TYPES[kind], from_pandas=True)
                                                      for c, kind in columns.items()], names=list(columns))

    return requests.mapInArrow(poll, ", ".join(f"{c} {kind}" for c, kind in columns.items()))


def fetch_current(locations: DataFrame, base_url: str, api_key: str = "", fetcher: Fetcher | None = None,
                  tasks: int | None = None, recorded: DataFrame | None = None) -> DataFrame:
    """One poll of the current-conditions service per location row.

    Returns ``location_id, city_name, lat, lon, fetched_at, status, body``, and
    ``tick`` if the rows have one; a location without coordinates or without an
    answer gets null status and body.  Locations are dealt over ``tasks`` tasks
    (default: all cores), each with up to ``CONCURRENT_REQUESTS`` requests in
    flight.  With ``recorded`` answers these are played back, with their times.
    """
    get, live = fetcher or http_get, recorded is None
    ticks = ["tick"] if "tick" in locations.columns else []
    requests = locations.select("location_id", F.col("name").alias("city_name"), "lat", "lon", *ticks,
                                request_address(base_url).alias("url"))
    if not live:
        requests = with_recorded(requests, recorded, "current")
    requests = requests.repartition(tasks or requests.sparkSession.sparkContext.defaultParallelism)

    def one(rec: dict) -> dict:
        send = get if live else Playback(rec["recorded"])
        status, body = (None, None)
        if rec["url"] is not None:
            url = rec["url"] + (f"&appid={urllib.parse.quote(api_key)}" if api_key else "")
            status, body = send(url)
        return {**rec, "fetched_at": _now() if live else send.at, "status": status, "body": body}

    return _send_all(requests, one, {**RESPONSE_COLUMNS, **dict.fromkeys(ticks, "long")})


def get_with_retries(get: Fetcher, url: str, retries: int = FORECAST_RETRIES,
                     backoff_s: float = FORECAST_BACKOFF_S) -> tuple[int | None, str | None]:
    """Retry failed or 429/5xx answers with exponential backoff."""
    status, body = get(url)
    for attempt in range(retries):
        if status is not None and status != 429 and status < 500:
            break
        if not isinstance(get, Playback):
            time.sleep(backoff_s * (2 ** attempt))
        status, body = get(url)
    return status, body


def forecast_block_of(body: str) -> dict | None:
    """The axis and twelve arrays of a forecast answer (unix-time format)."""
    try:
        hourly = json.loads(body)["hourly"]
        times = list(hourly["time"])
        step = (times[1] - times[0]) if len(times) > 1 else 3600
    except (ValueError, KeyError, TypeError):
        return None
    block = {"start_s": times[0] if times else 0, "step_s": step,
             "end_s": (times[-1] + step) if times else 0}
    for m in FORECAST_MEASURES:
        block[m] = hourly.get(m)
    return block


def fetch_forecast(locations: DataFrame, base_url: str = FORECAST_URL, fetcher: Fetcher | None = None,
                   tasks: int | None = None, recorded: DataFrame | None = None) -> DataFrame:
    """One hourly forecast block per location (answers that fail are dropped).

    With ``recorded`` answers these are played back, one for each attempt.
    """
    get, live = fetcher or http_get, recorded is None
    places = locations.select("location_id", "name", "lat", "lon")
    if not live:
        places = with_recorded(places, recorded, "forecast")
    spread = places.repartition(tasks or places.sparkSession.sparkContext.defaultParallelism)

    def one(rec: dict) -> dict | None:
        if any(x is None or math.isnan(x) for x in (rec["lat"], rec["lon"])):
            return None
        query = urllib.parse.urlencode({
            "latitude": rec["lat"], "longitude": rec["lon"], "hourly": ",".join(FORECAST_MEASURES),
            "timezone": FORECAST_TIMEZONE, "timeformat": "unixtime"})
        send = get if live else Playback(rec["recorded"])
        status, body = get_with_retries(send, f"{base_url}?{query}")
        block = forecast_block_of(body) if status == 200 and body else None
        if block is None:
            return None
        return {"location_id": rec["location_id"], "city_name": rec["name"],
                "fetched_at": _now() if live else send.at, **block}

    blocks = _send_all(spread, one, BLOCK_COLUMNS)
    return blocks.withColumn("block_id", F.xxhash64("location_id", "fetched_at")).select(
        "block_id", "location_id", "city_name", "fetched_at", "start_s", "end_s", "step_s",
        *FORECAST_MEASURES)


def fetch_or_reuse(locations: DataFrame, responses: DataFrame, base_url: str, api_key: str = "",
                   fetcher: Fetcher | None = None, ttl_s: int = 3600, now=None) -> DataFrame:
    """Answers for every location: a fresh successful response when one is
    younger than ``ttl_s``, otherwise a new poll.

    Only the locations that need a fetch are polled (a left anti-join on the
    reuse decision); the reused responses are unioned back by name.
    """
    from stratus.operators.feeds import response_reuse

    decision = response_reuse(locations, responses, now=now, ttl_s=ttl_s)
    stale = locations.join(decision.where(F.col("needs_fetch")).select("location_id"), "location_id", "left_semi")
    reused = responses.join(
        decision.where(~F.col("needs_fetch")).select(F.col("reused_response_id").alias("response_id")),
        "response_id", "left_semi",
    ).select("location_id", "city_name", "lat", "lon", "fetched_at", "status", "body")
    return fetch_current(stale, base_url, api_key, fetcher).unionByName(reused)


# The functions of this module run inside Python tasks.  Pickling them by
# value lets executors run them without the package being installed there.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
