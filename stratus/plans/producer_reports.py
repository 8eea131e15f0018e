"""Batch jobs over poll responses and the location list (the producer side)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import feeds, quality, responses as resp_ops
from stratus.session import ensure_utc
from stratus.sources import read_table
from stratus.sources.acquire import fetch_current, fetch_forecast

# Address of the current-conditions service; the access key is appended by
# the fetcher at request time and never stored.
CURRENT_CONDITIONS_URL = "https://api.openweathermap.org/data/2.5/weather"


def fetch_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every listed location once, played back from the folder's recorded session."""
    ensure_utc(spark)
    return fetch_current(read_table(spark, data_dir, "locations"), CURRENT_CONDITIONS_URL,
                         recorded=read_table(spark, data_dir, "service_answers"))


def fetch_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hourly forecast block per listed location, with the recorded session's failures and retries."""
    ensure_utc(spark)
    return fetch_forecast(read_table(spark, data_dir, "locations"), recorded=read_table(spark, data_dir, "service_answers"))


def request_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed, recovered and given-up requests per service, location and address."""
    return feeds.retry_report(read_table(spark, data_dir, "service_answers"))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "responses")


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped responses with the first reason that applies."""
    return resp_ops.rejected_responses(_responses(spark, data_dir))


def normalize_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted responses flattened to the 14-column observation row."""
    return resp_ops.normalize_current(resp_ops.accepted_payloads(_responses(spark, data_dir)))


def event_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ISO-8601 time text published for each accepted response."""
    accepted = resp_ops.accepted_payloads(_responses(spark, data_dir))
    return accepted.select("response_id", resp_ops.event_time_text().alias("datetime_text"))


def observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message key of each accepted response."""
    accepted = resp_ops.accepted_payloads(_responses(spark, data_dir))
    return accepted.select("response_id", resp_ops.message_key().alias("message_key"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and JSON value bytes of each accepted response."""
    return resp_ops.encode_messages(resp_ops.accepted_payloads(_responses(spark, data_dir)))


def request_urls(spark: SparkSession, data_dir: str, base: str = CURRENT_CONDITIONS_URL) -> DataFrame:
    """The request address of every location (no access key)."""
    return resp_ops.request_urls(read_table(spark, data_dir, "locations"), base)


def response_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: reuse a fresh successful response, or fetch again."""
    return feeds.response_reuse(read_table(spark, data_dir, "locations"), _responses(spark, data_dir))


def response_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls and first/last time per location and HTTP status."""
    return feeds.status_report(_responses(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls, successes, last success and longest gap per location."""
    return feeds.feed_freshness(read_table(spark, data_dir, "locations"), _responses(spark, data_dir))


def location_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues found in the location list."""
    return quality.location_issues(read_table(spark, data_dir, "locations"))


# ---------------------------------------------------------------------------
# SQL over the tables (DuckDB dialect).

RESPONSE_STATUS_REPORT_SQL = """
SELECT location_id, status, count(*) AS polls, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM responses GROUP BY location_id, status
"""

REQUEST_RETRY_REPORT_SQL = """
WITH requests AS (
  SELECT service, location_id, url, tick, count(*) AS attempts,
         count(*) FILTER (WHERE status IS NULL OR status < 200 OR status >= 400) AS failed
  FROM service_answers GROUP BY ALL)
SELECT service, location_id, url, count(*) AS requests, CAST(sum(attempts) AS BIGINT) AS attempts,
       CAST(sum(failed) AS BIGINT) AS failed_attempts, sum(failed) / sum(attempts) AS error_rate,
       count(*) FILTER (WHERE failed > 0 AND failed < attempts) AS recovered,
       count(*) FILTER (WHERE failed = attempts) AS given_up
FROM requests GROUP BY service, location_id, url
"""

FEED_FRESHNESS_SQL = """
WITH ok AS (SELECT location_id, fetched_at,
              fetched_at - lag(fetched_at) OVER (PARTITION BY location_id ORDER BY fetched_at) AS gap
            FROM responses WHERE status = 200),
agg AS (SELECT location_id, count(*) AS polls, count(*) FILTER (WHERE status = 200) AS ok_polls,
               max(fetched_at) FILTER (WHERE status = 200) AS last_ok_at
        FROM responses GROUP BY location_id),
gaps AS (SELECT location_id, CAST(floor(epoch(max(gap))) AS BIGINT) AS longest_gap_s
         FROM ok GROUP BY location_id)
SELECT l.location_id, coalesce(a.polls, 0) AS polls, coalesce(a.ok_polls, 0) AS ok_polls,
       a.last_ok_at, g.longest_gap_s
FROM locations l LEFT JOIN agg a USING (location_id) LEFT JOIN gaps g USING (location_id)
"""

RESPONSE_REUSE_SQL = """
WITH now AS (SELECT max(fetched_at) AS t FROM responses),
usable AS (SELECT r.location_id, r.response_id,
                  row_number() OVER (PARTITION BY r.location_id
                                     ORDER BY r.fetched_at DESC, r.response_id DESC) AS rn
           FROM responses r, now
           WHERE r.status = 200 AND r.fetched_at <= now.t AND r.fetched_at > now.t - INTERVAL 3600 SECOND)
SELECT l.location_id, u.response_id IS NULL AS needs_fetch, u.response_id AS reused_response_id
FROM locations l LEFT JOIN usable u ON u.location_id = l.location_id AND u.rn = 1
"""

LOCATION_CATALOG_CHECK_SQL = """
SELECT location_id, 'missing_coordinates' AS issue FROM locations WHERE lat IS NULL OR lon IS NULL
UNION ALL
SELECT location_id, 'coordinates_out_of_range' FROM locations
WHERE lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
UNION ALL
SELECT location_id, 'untrimmed_name' FROM locations WHERE regexp_matches(name, '^\\s|\\s$')
UNION ALL
SELECT location_id, 'shared_name' FROM locations
WHERE name IN (SELECT name FROM locations GROUP BY name HAVING count(DISTINCT location_id) > 1)
"""

_SECTIONS = ["main", "wind", "clouds", "sys", "rain"]
_BAD_SECTION = " OR ".join(
    f"coalesce(json_type(body, '$.{s}') <> 'OBJECT', false)" for s in _SECTIONS)

_REASONS = f"""
SELECT *, CASE
    WHEN status IS NULL THEN 'no_response'
    WHEN status < 200 OR status >= 400 THEN 'http_error'
    WHEN body IS NULL OR NOT coalesce(json_valid(body), false)
         OR coalesce(json_type(body), '') <> 'OBJECT' THEN 'not_json_object'
    WHEN {_BAD_SECTION} THEN 'bad_section'
  END AS reason
FROM responses
"""

REJECTED_RESPONSES_SQL = f"""
SELECT response_id, location_id, reason FROM ({_REASONS}) r WHERE reason IS NOT NULL
"""

_NUM = "TRY_CAST(json_extract_string(body, '{path}') AS DOUBLE)"


def _num(path: str) -> str:
    return _NUM.format(path=path)


NORMALIZE_CURRENT_SQL = f"""
SELECT response_id, city_name,
       CASE WHEN TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT) IS NOT NULL
             AND TRY_CAST(json_extract_string(body, '$.timezone') AS BIGINT) IS NOT NULL
            THEN to_timestamp(TRY_CAST(json_extract_string(body, '$.dt') AS BIGINT))
            ELSE fetched_at END AS datetime,
       {_num('$.main.temp')} AS temperature, {_num('$.main.humidity')} AS humidity,
       {_num('$.wind.speed')} AS wind_speed, {_num('$.clouds.all')} AS cloud_cover,
       {_num('$.visibility')} AS visibility, {_num('$.main.pressure')} AS air_pressure,
       {_num('$.main.sea_level')} AS air_pressure_sea_level,
       {_num('$.main.grnd_level')} AS air_pressure_ground_level,
       {_num('$.main.feels_like')} AS apparent_temperature, {_num('$.wind.deg')} AS wind_direction,
       CASE WHEN json_type(body, '/rain/1h') IS NULL THEN 0.0
            WHEN json_type(body, '/rain/1h') = 'NULL' THEN NULL
            ELSE {_num('/rain/1h')} END AS rain,
       json_extract_string(body, '$.sys.country') AS country
FROM ({_REASONS}) r WHERE reason IS NULL
"""
