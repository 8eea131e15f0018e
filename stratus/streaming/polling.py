"""Periodic polling, and the whole service from poll to summary views.

The schedule is a rate source: each of its rows is one tick, at which every
location is polled.  A batch may hold several ticks, which is how a recorded
session is played back faster than it was recorded.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.plans.jobs import CITY_VIEW, ViewTargets, read_view, refresh_summary_views
from stratus.plans.producer_reports import CURRENT_CONDITIONS_URL
from stratus.session import ensure_utc, run_folder
from stratus.sinks import TopicTarget, path_exists, write_batch_partition
from stratus.sources import read_table
from stratus.sources.acquire import fetch_current
from stratus.sources.topic import TopicSource
from stratus.streaming.jobs import IngestPaths, publish_handler, read_written, start_ingest

# Ticks of a recorded session that are played back in one batch.
PLAYED_AT_ONCE = 6

POLLS = ("response_id string, tick long, location_id long, city_name string, lat double, lon double, "
         "fetched_at timestamp, status int, body string")

BatchSink = Callable[[DataFrame, int], None]


def start_poll_stream(spark: SparkSession, locations: DataFrame, base_url: str, root: str, api_key: str = "",
                      fetcher=None, every: str = "10 seconds", recorded: DataFrame | None = None,
                      ticks_per_batch: int = 1, last_tick: int | None = None, sink: BatchSink | None = None,
                      on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Poll every location on each tick and store the responses below ``root``.

    ``sink`` gets each batch's stored responses.  A batch that is repeated after
    a stop uses what it stored before instead of polling again.  Each poll has an
    id made of the folder, tick and location.  The stream runs until stopped;
    after ``last_tick`` it polls no more.
    """
    ensure_utc(spark)
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", ticks_per_batch).load()

    def handle(batch: DataFrame, batch_id: int) -> None:
        due = [row.value for row in batch.select("value").collect() if last_tick is None or row.value <= last_tick]
        if due and not path_exists(spark, f"{root}/responses/batch_id={batch_id}"):
            rows = locations.withColumn("tick", F.explode(F.array(*map(F.lit, due))))
            polls = fetch_current(rows, base_url, api_key, fetcher, recorded=recorded)
            write_batch_partition(polls.withColumn("response_id", F.concat_ws("/", F.lit(root), "tick", "location_id")),
                                  f"{root}/responses", batch_id)
        if due and sink is not None:
            sink(read_written(spark, f"{root}/responses/batch_id={batch_id}", POLLS), batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    writer = ticks.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
    return writer.trigger(processingTime=every).start()


class TickCounter:
    """Waits until a polling stream has finished batch number ``n - 1``, then stops it."""

    def __init__(self, n: int) -> None:
        self.n = n
        self.event = threading.Event()

    def __call__(self, batch_id: int) -> None:
        if batch_id >= self.n - 1:
            self.event.set()

    def wait(self, query: StreamingQuery, timeout_s: float = 300.0) -> None:
        deadline = time.monotonic() + timeout_s
        while not self.event.wait(0.2):
            if query.exception() is not None or time.monotonic() > deadline:
                break
        query.stop()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        if not self.event.is_set():
            raise TimeoutError(f"polling did not finish {self.n} batches in {timeout_s} s")


def play_session(spark: SparkSession, data_dir: str, root: str, sink: BatchSink | None = None) -> None:
    """Poll on the schedule of the folder's recorded session, to its last tick."""
    recorded = read_table(spark, data_dir, "service_answers")
    last = recorded.where("service = 'current'").agg(F.max("tick")).first()[0]
    if last is None:
        return
    counter = TickCounter(last // PLAYED_AT_ONCE + 1)
    counter.wait(start_poll_stream(
        spark, read_table(spark, data_dir, "locations"), CURRENT_CONDITIONS_URL, root, every="0 seconds",
        recorded=recorded, ticks_per_batch=PLAYED_AT_ONCE, last_tick=last, sink=sink, on_batch=counter))


def poll_schedule_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responses of all polls of a recorded session, polled on schedule."""
    root = run_folder(spark, "poll_stream")
    play_session(spark, data_dir, root)
    return read_written(spark, f"{root}/responses", POLLS)


def run_session(spark: SparkSession, data_dir: str, root: str) -> ViewTargets:
    """Poll, publish, ingest and refresh both views; goes on where an earlier run in ``root`` stopped."""
    topic = TopicTarget(path=f"{root}/topic")
    play_session(spark, data_dir, f"{root}/polls", publish_handler(f"{root}/polls", topic))
    targets = ViewTargets(f"{root}/city_summary", f"{root}/daily_summary")
    if read_written(spark, topic.path, "key binary").isEmpty():
        return targets
    paths = IngestPaths(f"{root}/ingest")
    ingest = start_ingest(spark, TopicSource(path=topic.path), paths)
    ingest.awaitTermination()
    refresh_summary_views(spark, paths.archive, targets)
    return targets


def recorded_session_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city view after the whole service ran on a recorded session."""
    targets = run_session(spark, data_dir, run_folder(spark, "session"))
    return read_view(spark, targets.city_path, CITY_VIEW)
