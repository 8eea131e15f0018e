"""Streaming jobs: any batch split, restarts and replays give the batch result."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stratus.operators import messages as msg_ops
from stratus.operators import observations as obs_ops
from stratus.operators import summaries
from stratus.plans.topic_reports import BROKER_ORDER
from stratus.sources import read_table
from stratus.streaming import jobs as sj
from stratus.schemas import FORECAST_MEASURES, MEASURES, MESSAGE, OBSERVATION
from stratus.sinks import write_batch_partition
from stratus.streaming import views

from .brute import as_object, load
from .compare import assert_same_bag, norm, spark_rows


def split_topic(spark, data_dir, parts: int, out: str) -> list[str]:
    """The messages table as ``parts`` files in broker-time order."""
    staged = f"{out}/staged"
    msgs = read_table(spark, data_dir, "messages")
    msgs.repartitionByRange(parts, "timestamp", "partition", "offset").write.parquet(staged)
    return [os.path.join(staged, f) for f in sorted(os.listdir(staged)) if f.endswith(".parquet")]


@pytest.fixture
def topic(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stratus-topic-")
    files = split_topic(spark, odd_dir, 4, work)
    live = f"{work}/live"
    os.makedirs(live)
    return {"files": files, "live": live, "work": work, "data": odd_dir}


def deliver(topic, upto: int) -> None:
    for i, f in enumerate(topic["files"][:upto]):
        dst = os.path.join(topic["live"], f"part-{i:03d}.parquet")
        if not os.path.exists(dst):
            os.link(f, dst)


def parsed_batch(spark, data_dir, keep=()):
    return msg_ops.parse_observations(read_table(spark, data_dir, "messages"), keep=keep)


def test_empty_batch_touches_no_sink(spark, tmp_path):
    paths = sj.IngestPaths(str(tmp_path / "empty"))
    called = []
    handler = sj.ingest_handler(paths, point_sink=lambda lines, b: called.append(b))
    empty = spark.createDataFrame([], MESSAGE)
    handler(empty, 0)
    assert not called and not os.path.exists(paths.archive)


def test_replayed_fold_batch_counts_once(spark, odd_dir, tmp_path):
    paths = views.ViewPaths(str(tmp_path / "replay"))
    rows = parsed_batch(spark, odd_dir)
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    views.fold_batch(spark, paths, first, 0, ("daily",))
    views.fold_batch(spark, paths, second, 1, ("daily",))
    views.fold_batch(spark, paths, second, 1, ("daily",))
    daily = views.daily_view(spark, paths.daily)
    want = summaries.daily_summary(obs_ops.distinct_observations(rows))
    assert_same_bag(spark_rows(daily)[1], spark_rows(want)[1], digits=6)


def test_incremental_daily_refresh_equals_full_recompute(spark, odd_dir):
    got = views.incremental_daily_refresh(spark, odd_dir)
    archive = read_table(spark, odd_dir, "observations").select(*OBSERVATION.names)
    union = archive.unionByName(parsed_batch(spark, odd_dir))
    want = summaries.order_daily(summaries.daily_summary(obs_ops.distinct_observations(union)))
    assert_same_bag(spark_rows(got)[1], spark_rows(want)[1], digits=6)


def test_points_from_complete_and_incomplete_messages(spark, tmp_path):
    when = dt.datetime(2025, 1, 1)
    full = {name: 1.0 for name in MEASURES}
    # Made-up readings: batch, place in the topic, city and measures; the last one is sent twice.
    readings = [
        (0, 5, "A", full), (0, 6, "A", {"rain": 6.0}), (1, 7, "A", {"rain": float("nan"), "humidity": 7.0}),
        (1, 4, "A", {name: 4.0 for name in MEASURES}), (1, 3, "A", {"visibility": 3.0}),
        (0, 1, None, {"rain": 1.0}), (1, 2, None, {name: 2.0 for name in MEASURES}),
        (0, 1, "only part", {"rain": 1.0}), (0, 1, "no measure", {}), (0, 8, "B", full), (1, 8, "B", full),
    ]
    schema = "batch int, timestamp timestamp, partition int, offset long, " + OBSERVATION.simpleString()[7:-1].replace(":", " ")
    rows = spark.createDataFrame([(b, when, 0, at, city, when, *[m.get(name) for name in MEASURES], None)
                                  for b, at, city, m in readings], schema)
    parts = [views.point_partials(rows.where(F.col("batch") == b)) for b in (0, 1)]
    for b, part in enumerate(parts):
        write_batch_partition(part, str(tmp_path / "points"), b)
    got = {r.tags.get("city_name"): (r.fields, r.points) for r in views.points_view(spark, str(tmp_path / "points")).collect()}
    assert got == {"A": (full | {"rain": 6.0, "humidity": 7.0}, 5), None: ({name: 2.0 for name in MEASURES}, 2),
                   "only part": ({"rain": 1.0}, 1), "B": (full, 2)}
    # A complete message's place is kept once.
    kept = parts[0].where("city_name = 'B'").first()
    assert kept.complete.offset == 8 and all(kept[name] is None for name in MEASURES)


def test_points_stored_by_field_only_still_count(spark, tmp_path):
    when = dt.datetime(2025, 1, 1)
    message = msg_ops.parse_observations(_message_rows(spark, [("A", when, 1.5)], 0), keep=tuple(BROKER_ORDER))
    write_batch_partition(views.point_partials(message).drop("complete"), str(tmp_path / "points"), 0)
    assert [r.fields for r in views.points_view(spark, str(tmp_path / "points")).collect()] == [{"temperature": 1.5}]


def test_producer_streams_equal_batch_jobs(spark, odd_dir):
    from stratus.operators import forecast as fc
    from stratus.operators import responses as resp_ops

    got = sj.stream_normalize_responses(spark, odd_dir)
    want = resp_ops.encode_messages(resp_ops.accepted_payloads(read_table(spark, odd_dir, "responses")))
    assert_same_bag(spark_rows(got)[1], spark_rows(want)[1])
    got = sj.stream_forecast_rows(spark, odd_dir)
    want = fc.forecast_rows(read_table(spark, odd_dir, "forecast_blocks"))
    assert_same_bag(spark_rows(got)[1], spark_rows(want)[1])


def test_watermarked_windows_emit_closed_hours_once(spark, odd_dir):
    got = sj.stream_hourly_windows_watermarked(spark, odd_dir)
    keys = got.groupBy("city_name", "country", "window_start").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_a_batch_leaves_what_earlier_batches_wrote(spark, odd_dir, tmp_path):
    paths = views.ViewPaths(str(tmp_path / "many"))
    parts = parsed_batch(spark, odd_dir).randomSplit([1.0] * 5, seed=5)
    before: dict[str, float] = {}
    for batch_id, part in enumerate(parts):
        views.fold_batch(spark, paths, part, batch_id, ("city", "daily"))
        files = {str(f): f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
        assert all(files.get(f) == written for f, written in before.items())
        assert all(f"batch_id={batch_id}/" in f for f in files.keys() - before.keys())
        before = files
    distinct = obs_ops.distinct_observations(parsed_batch(spark, odd_dir))
    assert_same_bag(spark_rows(views.daily_view(spark, paths.daily))[1], spark_rows(summaries.daily_summary(distinct))[1], digits=6)
    assert_same_bag(spark_rows(views.city_view(spark, paths.city))[1], spark_rows(summaries.city_summary(distinct))[1], digits=6)


def test_views_of_an_empty_topic_have_no_rows(spark, tmp_path):
    import shutil

    empty = tmp_path / "empty"
    spark.createDataFrame([], MESSAGE).coalesce(1).write.parquet(str(tmp_path / "staged"))
    empty.mkdir()
    shutil.copy(next((tmp_path / "staged").glob("*.parquet")), empty / "messages.parquet")
    for job in (views.stream_dedup_archive, views.stream_city_summary, views.stream_daily_summary,
                views.stream_latest_conditions, views.stream_points_feed):
        assert job(spark, str(empty)).count() == 0


def _message_rows(spark, readings, first_offset):
    import json


    rows = []
    for i, (city, when, temp) in enumerate(readings):
        # Made-up topic messages for the test.
        value = json.dumps({"city_name": city, "datetime": when.isoformat() + "+00:00",
                            "temperature": temp, "country": "ZZ"}).encode()
        rows.append((None, bytearray(value), "weather-data", 0, first_offset + i, when, 0))
    return spark.createDataFrame(rows, MESSAGE)


def test_streams_read_tables_that_are_folders_of_files(spark, tmp_path):
    base = dt.datetime(2025, 1, 1)
    readings = [("A", base + dt.timedelta(minutes=20 * i), float(i)) for i in range(3 * 6)]  # hours 0..5
    _message_rows(spark, readings, 0).repartition(3).write.parquet(str(tmp_path / "data" / "messages.parquet"))
    # Another table whose name ends alike is not part of the topic.
    _message_rows(spark, readings, 100).coalesce(1).write.parquet(str(tmp_path / "data" / "old_messages.parquet"))
    assert sj.stream_ingest_archive(spark, str(tmp_path / "data")).count() == len(readings)
    windows = {r.window_start: r for r in sj.stream_hourly_windows_watermarked(spark, str(tmp_path / "data")).collect()}
    # The last reading is at 5:40, so with two hours of delay the windows up to 3:00 are closed.
    assert {start: (r.readings, r.max_temp) for start, r in windows.items()} == {
        base + dt.timedelta(hours=h): (3, 3.0 * h + 2) for h in range(3)}


def test_no_closed_window_gives_no_rows(spark, tmp_path):
    _message_rows(spark, [("A", dt.datetime(2025, 1, 1), 1.0)], 0).write.parquet(str(tmp_path / "messages.parquet"))
    assert sj.stream_hourly_windows_watermarked(spark, str(tmp_path)).collect() == []


def test_producer_stream_restart_publishes_each_response_once(spark, odd_dir, tmp_path):
    from stratus.operators import responses as resp_ops
    from stratus.schemas import RESPONSE

    staged = str(tmp_path / "staged")
    read_table(spark, odd_dir, "responses").repartitionByRange(3, "fetched_at").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    live = tmp_path / "live"
    live.mkdir()
    root = str(tmp_path / "producer")

    def run(upto):
        for i, f in enumerate(files[:upto]):
            dst = live / f"part-{i}.parquet"
            if not dst.exists():
                os.link(os.path.join(staged, f), dst)
        stream = spark.readStream.schema(RESPONSE).option("maxFilesPerTrigger", "1").parquet(str(live))
        sj._run(sj.start_normalize_responses(spark, stream, root))

    run(1)
    run(3)
    run(3)
    responses = read_table(spark, odd_dir, "responses")
    got = spark.read.parquet(f"{root}/topic").select("response_id", "key", "value")
    want = resp_ops.encode_messages(resp_ops.accepted_payloads(responses))
    assert_same_bag(spark_rows(got)[1], spark_rows(want)[1])
    rejected = spark.read.parquet(f"{root}/rejected").select("response_id", "location_id", "reason")
    assert_same_bag(spark_rows(rejected)[1], spark_rows(resp_ops.rejected_responses(responses))[1])
