"""Producer-side jobs against a plain-Python restatement of the poll rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stratus.operators import responses as resp_ops
from stratus.operators.messages import parse_observations
from stratus.plans import producer_reports as pr

from . import brute
from .compare import assert_matches_sql, assert_same_bag, norm, spark_rows

SECTIONS = ["main", "wind", "clouds", "sys", "rain"]
PATHS = {
    "temperature": ("main", "temp"), "humidity": ("main", "humidity"),
    "wind_speed": ("wind", "speed"), "cloud_cover": ("clouds", "all"),
    "visibility": (None, "visibility"), "air_pressure": ("main", "pressure"),
    "air_pressure_sea_level": ("main", "sea_level"),
    "air_pressure_ground_level": ("main", "grnd_level"),
    "apparent_temperature": ("main", "feels_like"), "wind_direction": ("wind", "deg"),
}


@pytest.fixture(params=["odd_dir", "mid_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reason(r):
    if r["status"] is None:
        return "no_response"
    if r["status"] < 200 or r["status"] >= 400:
        return "http_error"
    try:
        body = json.loads(r["body"]) if r["body"] is not None else None
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return "not_json_object"
    if any(s in body and not isinstance(body[s], dict) for s in SECTIONS):
        return "bad_section"
    return None


def normalized(r):
    body = json.loads(r["body"])
    d, tz = body.get("dt"), body.get("timezone")
    fetched = r["fetched_at"].replace(tzinfo=None)
    when = brute.EPOCH + dt.timedelta(seconds=d) if d is not None and tz is not None else fetched
    row = {"city_name": r["city_name"], "datetime": when}
    for m, (sec, key) in PATHS.items():
        v = body.get(sec, {}).get(key) if sec else body.get(key)
        row[m] = None if v is None else float(v)
    rain = body.get("rain", {})
    row["rain"] = float(rain["1h"]) if rain.get("1h") is not None else (None if "1h" in rain else 0.0)
    row["country"] = body.get("sys", {}).get("country")
    return tuple(row[c] for c in brute.COLUMNS)


def time_text(r):
    body = json.loads(r["body"])
    d, tz = body.get("dt"), body.get("timezone")
    if d is not None and tz is not None:
        return dt.datetime.fromtimestamp(d, dt.timezone(dt.timedelta(seconds=tz))).isoformat()
    return r["fetched_at"].astimezone(dt.timezone.utc).isoformat()


def key_text(r):
    d = json.loads(r["body"]).get("dt")
    return str(d or r["fetched_at"].timestamp())


def test_rejected_and_accepted_cover_all(spark, data_dir):
    rows = brute.load(data_dir, "responses")
    expected = [(r["response_id"], r["location_id"], reason(r)) for r in rows if reason(r)]
    _, actual = spark_rows(pr.rejected_responses(spark, data_dir))
    assert_same_bag(actual, expected)
    accepted = {r.response_id for r in pr.normalize_current(spark, data_dir).select("response_id").collect()}
    assert accepted == {r["response_id"] for r in rows if not reason(r)}


def test_normalize_current(spark, data_dir):
    rows = [r for r in brute.load(data_dir, "responses") if not reason(r)]
    expected = [(r["response_id"], *normalized(r)) for r in rows]
    _, actual = spark_rows(pr.normalize_current(spark, data_dir))
    assert_same_bag(actual, expected)


def test_event_time_text_and_keys(spark, data_dir):
    rows = [r for r in brute.load(data_dir, "responses") if not reason(r)]
    _, actual = spark_rows(pr.event_time_text(spark, data_dir))
    assert_same_bag(actual, [(r["response_id"], time_text(r)) for r in rows])
    _, actual = spark_rows(pr.observation_keys(spark, data_dir))
    assert_same_bag(actual, [(r["response_id"], key_text(r)) for r in rows])


def test_encode_round_trips(spark, data_dir):
    encoded = pr.encode_messages(spark, data_dir)
    normal = {r[0]: tuple(r[1:]) for r in pr.normalize_current(spark, data_dir).collect()}
    keys = {r[0]: r[1] for r in pr.observation_keys(spark, data_dir).collect()}
    rows = encoded.collect()
    assert len(rows) == len(normal)
    for r in rows:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert list(obj) == brute.COLUMNS
        assert bytes(r.key).decode("utf-8") == keys[r.response_id]
    as_messages = encoded.selectExpr("response_id AS partition", "0L AS offset", "value")
    parsed = {r[0]: tuple(r[2:]) for r in parse_observations(as_messages).collect()}
    for rid, row in normal.items():
        assert norm(parsed[rid]) == norm(row)


def test_request_urls(spark, data_dir):
    rows = brute.load(data_dir, "locations")
    expected = [(r["location_id"], None if r["lat"] is None or r["lon"] is None else
                 f"https://h/x?lat={r['lat']!r}&lon={r['lon']!r}&units=metric") for r in rows]
    _, actual = spark_rows(pr.request_urls(spark, data_dir, base="https://h/x"))
    assert_same_bag(actual, expected)
    assert all("appid" not in (u or "") for _, u in actual)


@pytest.mark.parametrize("job,sql", [
    (pr.response_status_report, pr.RESPONSE_STATUS_REPORT_SQL),
    (pr.feed_freshness, pr.FEED_FRESHNESS_SQL),
    (pr.response_reuse, pr.RESPONSE_REUSE_SQL),
    (pr.location_catalog_check, pr.LOCATION_CATALOG_CHECK_SQL),
    (pr.rejected_responses, pr.REJECTED_RESPONSES_SQL),
    (pr.normalize_current, pr.NORMALIZE_CURRENT_SQL),
], ids=["status", "freshness", "reuse", "catalog", "rejected", "normalize"])
def test_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_longest_gap_splits_busy_keys(spark):
    from stratus.operators.feeds import longest_gaps

    # Made-up poll times: one busy key spanning several hour buckets.
    times = [0, 10, 3590, 3700, 9000, 9005, 20000]
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=t)) for t in times]
                               + [(2, dt.datetime(2025, 1, 1))], "k long, ts timestamp")
    got = {r.k: r.max_gap_us for r in longest_gaps(df, "k", "ts").collect()}
    assert got == {1: 10995 * 1_000_000, 2: None}


def test_rain_and_time_rules(spark):
    # Made-up poll responses covering the section and time rules.
    fetched = dt.datetime(2025, 1, 5, 12, 0, 0, 93369)
    bodies = {
        1: '{"dt": 1704133800, "timezone": 25200, "main": {"temp": 20}}',
        2: '{"dt": 1704133800, "timezone": -12600, "rain": {}}',
        3: '{"dt": 1704133800, "rain": {"1h": null}}',
        4: '{"rain": {"3h": 2}, "timezone": 0}',
        5: '{"dt": 0, "timezone": 0, "rain": {"1h": 1.5}}',
        6: '{"rain": null}', 7: '{"main": null}', 8: '{"wind": 3}', 9: '[1]', 10: '',
    }
    df = spark.createDataFrame(
        [(i, 1, "Made Up", 0.0, 0.0, fetched, 200, b) for i, b in bodies.items()]
        + [(11, 1, "Made Up", 0.0, 0.0, fetched, 500, "oops"), (12, 1, "Made Up", 0.0, 0.0, fetched, None, None)],
        "response_id long, location_id long, city_name string, lat double, lon double, "
        "fetched_at timestamp, status int, body string")
    rejected = {r.response_id: r.reason for r in resp_ops.rejected_responses(df).collect()}
    assert rejected == {6: "bad_section", 7: "bad_section", 8: "bad_section", 9: "not_json_object",
                        10: "not_json_object", 11: "http_error", 12: "no_response"}
    acc = resp_ops.accepted_payloads(df)
    out = {r.response_id: r for r in acc.select(
        "response_id", resp_ops.event_time_text().alias("t"), resp_ops.message_key().alias("k"),
        *resp_ops.observation_columns()).collect()}
    assert out[1].t == "2024-01-02T01:30:00+07:00" and out[1].k == "1704133800"
    assert out[2].t == "2024-01-01T15:00:00-03:30" and out[2].rain == 0.0
    assert out[3].t == "2025-01-05T12:00:00.093369+00:00" and out[3].rain is None
    assert out[3].k == "1704133800"
    assert out[4].rain == 0.0 and out[4].k == "1736078400.093369"
    assert out[5].t == "1970-01-01T00:00:00+00:00" and out[5].k == "1736078400.093369"
    assert out[5].datetime == dt.datetime(1970, 1, 1)
