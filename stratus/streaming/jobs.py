"""Streaming jobs over the topic, the poll responses and forecast blocks.

Each ``start_*`` function wires a stream to its ``foreachBatch`` handler
and returns the running ``StreamingQuery``; ``trigger`` defaults to
``availableNow`` (process what is there, then stop), and a deployment
passes ``{"processingTime": "10 seconds"}`` or similar.  Each
``(spark, data_dir)`` function runs one job over a data folder to the end
and returns its final output read back from the sink.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stratus.operators import forecast as fc
from stratus.operators import messages as msg_ops
from stratus.operators import points as pt
from stratus.operators import responses as resp_ops
from stratus.schemas import (
    DEFAULT_MEASUREMENT,
    FORECAST_BLOCK,
    OBSERVATION,
    OBSERVATION_COLUMNS,
    RESPONSE,
)
from stratus.session import ensure_utc, run_folder
from stratus.sinks import (
    ACCEPTED,
    PointStore,
    TopicTarget,
    path_exists,
    publish_messages,
    send_lines,
    write_batch_partition,
    write_lines,
)
from stratus.sources.tables import stream_path
from stratus.sources.topic import TopicSource, read_topic_stream, table_topic

Trigger = dict


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: Trigger | None, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(stream_path(data_dir, name))


# ---------------------------------------------------------------------------
# Ingest: topic -> time-series points + Parquet archive


@dataclass
class IngestPaths:
    """Folders of one ingest deployment."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def points(self) -> str:
        return f"{self.root}/points"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


PointSink = Callable[[DataFrame, int], None]


def line_file_sink(path: str) -> PointSink:
    """A point sink writing each batch's lines as text under ``batch_id=<id>``."""
    def write(lines: DataFrame, batch_id: int) -> None:
        write_lines(lines, f"{path}/batch_id={batch_id}")
    return write


def store_sink(store: PointStore, account: str) -> PointSink:
    """A point sink sending each batch's lines to a time-series store.

    What the store accepted is noted per batch below ``account``.  The batch
    fails if a request is never accepted, and its replay sends all its lines
    again; the store merges points by identity, so none is added twice.
    """
    def write(lines: DataFrame, batch_id: int) -> None:
        write_batch_partition(send_lines(lines, store), account, batch_id)
    return write


def ingest_handler(paths: IngestPaths, point_sink: PointSink | None = None,
                   measurement: str = DEFAULT_MEASUREMENT, fail_on_sink_error: bool = True):
    """The per-batch work of the ingest stream.

    Skips an empty batch; caches the parsed batch once; writes points for
    rows with a time, then appends every parsed row to the archive.  A
    failing point sink does not stop the archive write; afterwards the
    batch fails (by default) so it is replayed, and the replay replaces its
    own archive partition instead of adding rows twice.  The batch's counts
    (received, with a time, points, archived) come from the cached batch and are
    stored per batch in ``paths.counts``.
    """
    sink = point_sink or line_file_sink(paths.points)

    def handle(raw: DataFrame, batch_id: int) -> None:
        if raw.isEmpty():
            return
        batch = msg_ops.parse_observations(raw).persist()
        errors = []
        try:
            try:
                pts = pt.observation_points(batch, measurement)
                sink(pts.select(pt.line_protocol(pts).alias("line")), batch_id)
            except Exception as exc:
                errors.append(("points", exc))
            try:
                write_batch_partition(batch.select(*OBSERVATION_COLUMNS), paths.archive, batch_id)
            except Exception as exc:
                errors.append(("archive", exc))
            if not errors:
                points = pt.observation_points(batch, measurement).count()
                counts = batch.agg(F.count("*").alias("received"), F.count("datetime").alias("with_time"),
                                   F.lit(points).cast("long").alias("points"), F.count("*").alias("archived"))
                write_batch_partition(counts, paths.counts, batch_id)
        finally:
            batch.unpersist()
        if errors and fail_on_sink_error:
            raise RuntimeError("; ".join(f"{name} sink failed: {exc}" for name, exc in errors))

    return handle


def start_ingest(spark: SparkSession, source: TopicSource, paths: IngestPaths,
                 point_sink: PointSink | None = None, trigger: Trigger | None = None) -> StreamingQuery:
    """Topic -> parse with the fixed schema -> points and archive."""
    ensure_utc(spark)
    return _start(read_topic_stream(spark, source), ingest_handler(paths, point_sink),
                  paths.checkpoint, trigger)


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """What a stream wrote below ``path``; no rows if it had nothing to write."""
    nothing = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return nothing
    # The batch number in the folder names is left out.
    return spark.read.schema(schema).parquet(path).select(*nothing.columns)


def read_archive_output(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path, OBSERVATION).select(*OBSERVATION_COLUMNS)


def stream_ingest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a folder's messages as a stream; return the archive."""
    paths = IngestPaths(run_folder(spark, "stream_ingest"))
    _run(start_ingest(spark, table_topic(data_dir), paths))
    return read_archive_output(spark, paths.archive)


# ---------------------------------------------------------------------------
# Live time-series feed


def start_store_feed(spark: SparkSession, source: TopicSource, store: PointStore, root: str,
                     trigger: Trigger | None = None) -> StreamingQuery:
    """Send the topic's points to a store as they arrive; the account is in ``root``."""
    ensure_utc(spark)
    send = store_sink(store, f"{root}/accepted")

    def handle(raw: DataFrame, batch_id: int) -> None:
        if not raw.isEmpty():
            points = pt.observation_points(msg_ops.parse_observations(raw))
            send(points.select(pt.line_protocol(points).alias("line")), batch_id)

    return _start(read_topic_stream(spark, source), handle, f"{root}/_checkpoint", trigger)


def accepted_points(spark: SparkSession, account: str) -> DataFrame:
    """The distinct points in an account that kept its lines, with the organisation, bucket and precision of their requests."""
    lines = (read_written(spark, account, ACCEPTED).select("address", F.explode("lines").alias("line")).distinct())
    named = [F.url_decode(F.parse_url("address", F.lit("QUERY"), F.lit(name))).alias(name) for name in ("org", "bucket", "precision")]
    return pt.read_lines(lines.select(*named, "line"))


def live_store_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed a folder's topic to a stand-in for the store that accepts every request; return what it received."""
    root = run_folder(spark, "store_feed")
    store = PointStore("http://point-store/api/v2/write", poster=lambda *request: 204, keep_lines=True)
    _run(start_store_feed(spark, table_topic(data_dir), store, root))
    return accepted_points(spark, f"{root}/accepted")


# ---------------------------------------------------------------------------
# Forecast records of the shared topic


def start_forecast_archive(spark: SparkSession, source: TopicSource, root: str,
                           trigger: Trigger | None = None) -> StreamingQuery:
    """Archive the topic's forecast records with all their measures."""
    ensure_utc(spark)

    def handle(raw: DataFrame, batch_id: int) -> None:
        if not raw.isEmpty():
            write_batch_partition(msg_ops.forecast_records(raw), f"{root}/forecasts", batch_id)

    return _start(read_topic_stream(spark, source), handle, f"{root}/_checkpoint", trigger)


def stream_forecast_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast records of a folder's topic, ingested as a stream."""
    root = run_folder(spark, "forecast_archive")
    _run(start_forecast_archive(spark, table_topic(data_dir), root))
    return read_written(spark, f"{root}/forecasts", msg_ops.FORECAST_RECORD)


# ---------------------------------------------------------------------------
# Per-batch bookkeeping counts


def start_batch_counts(spark: SparkSession, source: TopicSource, paths: IngestPaths,
                       trigger: Trigger | None = None) -> StreamingQuery:
    """The ingest stream; its per-batch counts land in ``paths.counts``."""
    return start_ingest(spark, source, paths, trigger=trigger)


def summed_counts(spark: SparkSession, path: str) -> DataFrame:
    df = read_written(spark, path, "received long, with_time long, points long, archived long")
    return df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                    for c in ("received", "with_time", "points", "archived")])


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch counts recorded by the ingest stream, summed over the run."""
    paths = IngestPaths(run_folder(spark, "stream_counts"))
    _run(start_batch_counts(spark, table_topic(data_dir), paths))
    return summed_counts(spark, paths.counts)


# ---------------------------------------------------------------------------
# Quarantine of unreadable messages


def start_reject_quarantine(spark: SparkSession, source: TopicSource, paths: IngestPaths,
                            trigger: Trigger | None = None) -> StreamingQuery:
    """Unreadable messages to the quarantine, the rest to the archive."""
    ensure_utc(spark)
    stream = read_topic_stream(spark, source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            write_batch_partition(msg_ops.malformed_messages(batch), paths.quarantine, batch_id)
            readable = msg_ops.parse_observations(msg_ops.readable_messages(batch), keep=())
            write_batch_partition(readable, paths.archive, batch_id)
        finally:
            batch.unpersist()

    return _start(stream, handle, paths.checkpoint, trigger)


def stream_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages of a folder's topic, read back."""
    paths = IngestPaths(run_folder(spark, "stream_quarantine"))
    _run(start_reject_quarantine(spark, table_topic(data_dir), paths))
    return read_written(spark, paths.quarantine, "partition int, offset long, timestamp timestamp, value_text string")


# ---------------------------------------------------------------------------
# Producer streams: responses and forecast blocks


def publish_handler(root: str, target: TopicTarget):
    """Per batch of responses: publish the accepted ones, keep rejects with their reason.

    Only the first batch after a start can be a replay, so only there the topic
    is searched for messages that were sent before the stop.
    """
    replay = [True]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        payload = resp_ops.with_payload(batch).persist()
        try:
            ids = [c for c in ("response_id", "location_id", "tick") if c in batch.columns]
            write_batch_partition(payload.where(F.col("reason").isNotNull()).select(*ids, "reason"),
                                  f"{root}/rejected", batch_id)
            accepted = payload.where(F.col("reason").isNull())
            publish_messages(resp_ops.encode_messages(accepted), target, ["response_id"], only_missing=replay[0])
            replay[0] = False
        finally:
            payload.unpersist()

    return handle


def start_normalize_responses(spark: SparkSession, responses: DataFrame, root: str, target: TopicTarget | None = None,
                              trigger: Trigger | None = None) -> StreamingQuery:
    """Validate and publish responses as they arrive, to Kafka or (by default) to files under ``root``."""
    ensure_utc(spark)
    return _start(responses, publish_handler(root, target or TopicTarget(path=f"{root}/topic")), f"{root}/_checkpoint", trigger)


def stream_normalize_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published from a folder's responses read as a stream."""
    root = run_folder(spark, "stream_responses")
    _run(start_normalize_responses(spark, _table_stream(spark, data_dir, "responses", RESPONSE), root))
    return read_written(spark, f"{root}/topic", "response_id long, key binary, value binary")


def start_forecast_rows(spark: SparkSession, blocks: DataFrame, root: str,
                        trigger: Trigger | None = None) -> StreamingQuery:
    """Unnest arriving blocks; invalid blocks go whole to the quarantine."""
    ensure_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            write_batch_partition(fc.block_rejects(batch), f"{root}/rejected", batch_id)
            write_batch_partition(fc.forecast_rows(batch), f"{root}/rows", batch_id)
        finally:
            batch.unpersist()

    return _start(blocks, handle, f"{root}/_checkpoint", trigger)


def stream_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows of a folder's blocks read as a stream."""
    root = run_folder(spark, "stream_forecast")
    _run(start_forecast_rows(spark, _table_stream(spark, data_dir, "forecast_blocks", FORECAST_BLOCK), root))
    cols = ["block_id", "location_id", "city_name", "datetime", *fc.FORECAST_MEASURES]
    schema = fc.forecast_rows(spark.createDataFrame([], FORECAST_BLOCK)).select(*cols).schema
    return read_written(spark, f"{root}/rows", schema)


# ---------------------------------------------------------------------------
# Event-time windows with a watermark


HOURLY_WINDOW = ("city_name string, country string, window_start timestamp, window_end timestamp, readings long, "
                 "avg_temp double, max_temp double, min_temp double, total_rain double")


def hourly_windows(parsed: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Hourly per-city windows; rows later than the watermark are dropped.

    In append mode each window is emitted once, when the watermark passes
    its end; its state is then dropped, so state stays bounded.
    """
    return (
        parsed.where(F.col("datetime").isNotNull())
        .withWatermark("datetime", watermark)
        .groupBy(F.window("datetime", "1 hour"), "city_name", "country")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temp"),
             F.max("temperature").alias("max_temp"), F.min("temperature").alias("min_temp"),
             F.sum("rain").alias("total_rain"))
        .select("city_name", "country", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "readings", "avg_temp", "max_temp",
                "min_temp", "total_rain")
    )


def start_hourly_windows(spark: SparkSession, source: TopicSource, root: str, watermark: str = "2 hours",
                         trigger: Trigger | None = None) -> StreamingQuery:
    ensure_utc(spark)
    parsed = msg_ops.parse_observations(read_topic_stream(spark, source), keep=())
    return (
        hourly_windows(parsed, watermark).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint").option("path", f"{root}/windows")
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def stream_hourly_windows_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed hourly windows of a folder's topic stream."""
    root = run_folder(spark, "stream_windows")
    _run(start_hourly_windows(spark, table_topic(data_dir), root))
    return read_written(spark, f"{root}/windows", HOURLY_WINDOW)
