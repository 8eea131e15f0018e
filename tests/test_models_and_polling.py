"""Anomaly flags, the nowcast and location polling (with a fake service)."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest

from stratus.operators import models
from stratus.operators.responses import accepted_payloads
from stratus.plans import archive_reports as ar
from stratus.plans import producer_reports as pr
from stratus.schemas import FORECAST_MEASURES, OBSERVATION
from stratus.sinks import TopicTarget
from stratus.sources.acquire import fetch_current, fetch_forecast, get_with_retries
from stratus.streaming import polling

from .brute import load
from .compare import assert_same_bag, spark_rows


def obs_rows(spark, rows):
    from stratus.schemas import OBSERVATION

    full = []
    for city, when, temp, vis in rows:
        full.append((city, when, temp, 50.0, 3.0, 20.0, vis, 1010.0, 1010.0, 1000.0, temp, 90.0, 0.0, "ZZ"))
    return spark.createDataFrame(full, OBSERVATION)


def test_anomalies_flag_faults_not_ordinary_values(spark):
    # Made-up readings: one city with ordinary temperatures, one fault, one NaN, one -999.
    base = dt.datetime(2025, 1, 1)
    rows = [("Testville", base + dt.timedelta(hours=i), 20.0 + (i % 5), 10000.0) for i in range(100)]
    rows += [("Testville", base + dt.timedelta(hours=200), 55.0, 9000.0),
             ("Testville", base + dt.timedelta(hours=201), float("nan"), 10000.0),
             ("Testville", base + dt.timedelta(hours=202), -999.0, 10000.0)]
    flags = models.reading_anomalies(obs_rows(spark, rows)).where("measure = 'temperature'").collect()
    reasons = {int((r.datetime - base).total_seconds() // 3600): r.reason for r in flags}
    assert reasons == {200: "outlier", 201: "not_a_number", 202: "out_of_range"}
    vis = models.reading_anomalies(obs_rows(spark, rows)).where("measure = 'visibility'").count()
    assert vis == 0


def test_nowcast_persistence_error_matches_hand_count(spark):
    # Made-up hourly series with a daily cycle; persistence error is the mean |next - now|.
    base = dt.datetime(2025, 1, 1)
    temps = [10 + 5 * math.sin(2 * math.pi * h / 24) for h in range(24 * 20)]
    rows = [("Cycleton", base + dt.timedelta(hours=h), t, 10000.0) for h, t in enumerate(temps)]
    out = models.temperature_nowcast(obs_rows(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.train_hours + r.test_hours == len(temps) - 2
    first_test = len(temps) - 1 - r.test_hours
    want = sum(abs(temps[h + 1] - temps[h]) for h in range(first_test, len(temps) - 1)) / r.test_hours
    assert abs(r.persistence_mae - want) < 1e-9
    assert r.model_mae < 0.1 * r.persistence_mae


def test_registered_models_run(spark, odd_dir):
    reasons = {r.reason for r in ar.reading_anomalies(spark, odd_dir).select("reason").distinct().collect()}
    assert reasons and reasons <= {"not_a_number", "out_of_range", "outlier"}
    assert ar.temperature_nowcast(spark, odd_dir).count() > 0


def fake_service(url):
    # Made-up answers: a 500 for one location, a JSON body for the others.
    if "lat=2.0" in url:
        return 500, "server error"
    return 200, json.dumps({"dt": 1735689600, "timezone": 0, "main": {"temp": 1.5}})


def test_fetch_current_polls_every_location(spark):
    locs = spark.createDataFrame([(1, "A", 1.0, 1.0), (2, "B", 2.0, 2.0), (3, "C", None, 3.0)],
                                 "location_id long, name string, lat double, lon double")
    # "k" is a made-up access key for the test.
    rows = {r.location_id: r for r in fetch_current(locs, "https://svc/x", "k", fake_service, tasks=2).collect()}
    assert rows[1].status == 200 and json.loads(rows[1].body)["main"]["temp"] == 1.5
    assert rows[2].status == 500 and rows[3].status is None and rows[3].body is None


def test_forecast_fetch_retries_then_parses():
    calls = []

    def flaky(url):
        calls.append(url)
        return (503, "") if len(calls) < 3 else (200, "ok")

    assert get_with_retries(flaky, "u", backoff_s=0.0) == (200, "ok") and len(calls) == 3


def test_fetch_forecast_builds_blocks(spark):
    def answer(url):
        # Made-up forecast answer with three hourly steps.
        hourly = {"time": [1704067200, 1704070800, 1704074400]}
        hourly.update({m: [0.5, 0.5, 0.5] for m in FORECAST_MEASURES})
        return 200, json.dumps({"hourly": hourly})

    locs = spark.createDataFrame([(1, "A", 1.0, 1.0)], "location_id long, name string, lat double, lon double")
    block = fetch_forecast(locs, fetcher=answer).first()
    assert (block.start_s, block.end_s, block.step_s) == (1704067200, 1704078000, 3600)
    assert block.temperature_2m == [0.5, 0.5, 0.5]


def test_a_task_holds_the_answers_of_few_requests(spark):
    class Answer(str):
        held = 0

        def __del__(self):
            Answer.held -= 1

    def count_held(url):
        # Made-up answers; the status tells how many of them the task holds.
        Answer.held += 1
        return Answer.held, Answer("x")

    locs = spark.range(4000).selectExpr("id AS location_id", "'A' AS name", "1D AS lat", "1D AS lon")
    got = fetch_current(locs, "https://svc/x", fetcher=count_held, tasks=1)
    assert tuple(got.selectExpr("count(DISTINCT location_id)", "max(status) < 1000").first()) == (4000, True)


def test_poll_stream_runs_ticks(spark, tmp_path):
    locs = spark.createDataFrame([(1, "A", 1.0, 1.0), (2, "B", 3.0, 3.0)],
                                 "location_id long, name string, lat double, lon double")
    counter = polling.TickCounter(2)
    q = polling.start_poll_stream(spark, locs, "https://svc/x", str(tmp_path), fetcher=fake_service,
                             every="1 second", on_batch=counter)
    counter.wait(q)
    got = spark.read.parquet(f"{tmp_path}/responses")
    assert got.where("batch_id < 2").count() == 4


def recorded_attempts(data_dir, service):
    """Attempts of the recording by location and tick, in order."""
    out = {}
    for row in sorted(load(data_dir, "service_answers"), key=lambda r: r["attempt"]):
        if row["service"] == service:
            out.setdefault((row["location_id"], row["tick"]), []).append(row)
    return out


def test_played_back_polls_are_the_recorded_ones(spark, odd_dir):
    attempts = recorded_attempts(odd_dir, "current")
    listed = {row["location_id"]: row for row in load(odd_dir, "locations")}
    last = max(tick for _, tick in attempts)
    want = Counter()
    for location_id, row in listed.items():
        for tick in range(last + 1):
            asked = row["lat"] is not None and row["lon"] is not None
            answer = attempts.get((location_id, tick), [{}])[0] if asked else {}
            want[location_id, tick, answer.get("status"), answer.get("body")] += 1
    got = polling.poll_schedule_stream(spark, odd_dir).collect()
    assert Counter((r.location_id, r.tick, r.status, r.body) for r in got) == want
    assert len({r.response_id for r in got}) == len(got)


def test_played_back_forecasts_need_as_many_attempts_as_recorded(spark, mid_dir):
    want = {}
    for (location_id, _), rows in recorded_attempts(mid_dir, "forecast").items():
        # A client with five retries sends six requests and stops at the first answer that is no failure.
        answer = next((r for r in rows[:6] if r["status"] is not None and r["status"] != 429 and r["status"] < 500), None)
        if answer and answer["status"] == 200:
            try:
                want[location_id] = (answer["fetched_at"].replace(tzinfo=None), json.loads(answer["body"])["hourly"]["temperature_2m"])
            except (ValueError, KeyError):
                pass
    listed = {row["location_id"] for row in load(mid_dir, "locations") if row["lat"] is not None}
    got = {r.location_id: (r.fetched_at, r.temperature_2m) for r in pr.fetch_hourly_forecast(spark, mid_dir).collect()}
    assert set(got) <= listed and len(got) > 40
    for location_id, block in got.items():
        assert block == want[location_id]


def test_session_that_stops_midway_ends_as_one_that_does_not(spark, odd_dir, tmp_path):
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    targets = polling.run_session(spark, odd_dir, whole)
    calls = []

    def crash(responses, batch_id):
        polling.publish_handler(f"{stopped}/polls", TopicTarget(path=f"{stopped}/topic"))(responses, batch_id)
        calls.append(batch_id)
        if batch_id == 1:
            raise OSError("stopped after publishing")

    with pytest.raises(Exception):
        polling.play_session(spark, odd_dir, f"{stopped}/polls", crash)
    again = polling.run_session(spark, odd_dir, stopped)
    assert calls == [0, 1]
    archive = {}
    for root in (whole, stopped):
        archive[root] = spark_rows(spark.read.schema(OBSERVATION).parquet(f"{root}/ingest/archive").select(*OBSERVATION.names))[1]
    assert_same_bag(archive[stopped], archive[whole])
    accepted = accepted_payloads(polling.read_written(spark, f"{whole}/polls/responses", polling.POLLS))
    assert len(archive[whole]) == accepted.count() > 0
    for path in ("city_path", "daily_path"):
        views = [spark_rows(spark.read.parquet(getattr(t, path)))[1] for t in (targets, again)]
        assert_same_bag(*views)


def test_fetch_or_reuse_polls_only_stale_locations(spark):
    from stratus.sources.acquire import fetch_or_reuse

    now = dt.datetime(2025, 1, 1, 12, 0, 0)
    locs = spark.createDataFrame([(1, "A", 1.0, 1.0), (2, "B", 3.0, 3.0), (3, "C", 4.0, 4.0)],
                                 "location_id long, name string, lat double, lon double")
    # Made-up earlier polls: a fresh success for A, a stale one for B, a fresh failure for C.
    responses = spark.createDataFrame(
        [(10, 1, "A", 1.0, 1.0, now - dt.timedelta(minutes=5), 200, "{}"),
         (11, 2, "B", 3.0, 3.0, now - dt.timedelta(hours=2), 200, "{}"),
         (12, 3, "C", 4.0, 4.0, now - dt.timedelta(minutes=1), 500, "x")],
        "response_id long, location_id long, city_name string, lat double, lon double, "
        "fetched_at timestamp, status int, body string")
    got = {r.location_id: r for r in fetch_or_reuse(locs, responses, "https://svc/x", fetcher=fake_service,
                                                    now=now).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].fetched_at == now - dt.timedelta(minutes=5)
    assert got[2].fetched_at > now and got[3].fetched_at > now
