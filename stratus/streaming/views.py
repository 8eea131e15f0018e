"""Views kept current from the topic, batch by batch.

Each batch adds its own partial aggregates (counts, sums, extremes, last values)
as one ``batch_id`` partition, and reading a view combines them in one grouping.
A batch therefore never reads or rewrites what earlier batches wrote, and a
replayed batch replaces its own partition.

Summaries count each distinct reading once, so batches are first reduced to rows
that no earlier batch had.  The distinct rows are stored by UTC month, and a batch is
compared only with the dates that it touches, in the folders of their months.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.functions import utc_date
from stratus.operators import points as pt
from stratus.operators import summaries
from stratus.operators.messages import parse_observations
from stratus.plans.jobs import DAILY_VIEW
from stratus.plans.topic_reports import BROKER_ORDER
from stratus.schemas import DEFAULT_MEASUREMENT, MEASURES, OBSERVATION, OBSERVATION_COLUMNS
from stratus.session import ensure_utc, run_folder
from stratus.sinks import path_exists, write_batch_partition
from stratus.sources import read_table
from stratus.sources.topic import TopicSource, read_topic_stream, table_topic
from stratus.streaming.jobs import Trigger, _run, _start, read_written


@dataclass
class ViewPaths:
    """Folders of one deployment of maintained views."""

    root: str

    @property
    def distinct(self) -> str:
        return f"{self.root}/distinct"

    @property
    def city(self) -> str:
        return f"{self.root}/city"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest"

    @property
    def points(self) -> str:
        return f"{self.root}/points"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


# ---------------------------------------------------------------------------
# Distinct readings


_STORED = T.StructType([*OBSERVATION.fields, T.StructField("date", T.DateType()), T.StructField("batch_id", T.LongType())])


def _month_folder(date: dt.date | None) -> str:
    return f"month={'__HIVE_DEFAULT_PARTITION__' if date is None else f'{date.year:04d}-{date.month:02d}'}"


def add_distinct(spark: SparkSession, rows: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Store the rows that no earlier batch had; return them, cached (the caller unpersists).

    Earlier batches are those with a smaller id, so a replayed batch sees the
    same history and stores the same rows.
    """
    batch = (rows.select(*OBSERVATION_COLUMNS).distinct()
             .withColumn("date", utc_date(F.col("datetime"))).persist())
    dates = [row.date for row in batch.select("date").distinct().collect()]
    known = [folder for folder in sorted({f"{store}/{_month_folder(date)}" for date in dates}) if path_exists(spark, folder)]
    new = batch
    if known:
        seen = (spark.read.option("basePath", store).schema(_STORED).parquet(*known)
                .where((F.col("batch_id") < batch_id) & (F.col("date").isin([d for d in dates if d]) | F.col("date").isNull())))
        same = functools.reduce(Column.__and__, [batch[c].eqNullSafe(seen[c]) for c in OBSERVATION_COLUMNS])
        new = batch.join(seen, same, "left_anti").persist()
    write_batch_partition(new.withColumn("month", F.date_format("date", "yyyy-MM")), store, batch_id, ["month"])
    if new is not batch:
        batch.unpersist()
    return new


# ---------------------------------------------------------------------------
# Summaries: partial aggregates of new distinct rows


def city_partials(rows: DataFrame) -> DataFrame:
    """Per city: what its summary is made of."""
    t, h = F.col("temperature"), F.col("humidity")
    return rows.groupBy("city_name", "country").agg(
        F.count(t).alias("n_temp"), F.sum(t).alias("sum_temp"), F.max(t).alias("max_temp"), F.min(t).alias("min_temp"),
        F.count(h).alias("n_hum"), F.sum(h).alias("sum_hum"), F.sum("rain").alias("total_rain"))


CITY_PARTIALS = ("city_name string, country string, n_temp long, sum_temp double, max_temp double, min_temp double, "
                 "n_hum long, sum_hum double, total_rain double")


def city_view(spark: SparkSession, path: str) -> DataFrame:
    """The city summary over all batches."""
    total = read_written(spark, path, CITY_PARTIALS).groupBy("city_name", "country").agg(
        F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
        *[F.sum(c).alias(c) for c in ("n_temp", "sum_temp", "n_hum", "sum_hum", "total_rain")])
    return total.select(
        "city_name", "country", F.when(F.col("n_temp") > 0, F.col("sum_temp") / F.col("n_temp")).alias("avg_temp"),
        "max_temp", "min_temp", F.when(F.col("n_hum") > 0, F.col("sum_hum") / F.col("n_hum")).alias("avg_humidity"),
        "total_rain")


def daily_view(spark: SparkSession, path: str) -> DataFrame:
    """The daily summary over all batches; each batch's part is a daily summary of its own."""
    return read_written(spark, path, DAILY_VIEW).groupBy("city_name", "country", "date").agg(
        F.max("daily_high_temp").alias("daily_high_temp"), F.min("daily_low_temp").alias("daily_low_temp"),
        F.sum("daily_total_rain").alias("daily_total_rain"))


def fold_batch(spark: SparkSession, paths: ViewPaths, rows: DataFrame, batch_id: int, views: tuple[str, ...]) -> None:
    """Add a batch of parsed rows to the distinct rows and to the named views."""
    new = add_distinct(spark, rows, batch_id, paths.distinct)
    try:
        if "city" in views:
            write_batch_partition(city_partials(new), paths.city, batch_id)
        if "daily" in views:
            write_batch_partition(summaries.daily_summary(new), paths.daily, batch_id)
    finally:
        new.unpersist()


def start_fold(spark: SparkSession, source: TopicSource, paths: ViewPaths, views: tuple[str, ...],
               trigger: Trigger | None = None) -> StreamingQuery:
    """Keep the distinct rows and the named views (``city``, ``daily``) current."""
    ensure_utc(spark)

    def handle(raw: DataFrame, batch_id: int) -> None:
        if not raw.isEmpty():
            fold_batch(spark, paths, parse_observations(raw, keep=()), batch_id, views)

    return _start(read_topic_stream(spark, source), handle, paths.checkpoint, trigger)


def stream_dedup_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct parsed reading stored once; return the archive."""
    paths = ViewPaths(run_folder(spark, "stream_dedup"))
    _run(start_fold(spark, table_topic(data_dir), paths, ()))
    return read_written(spark, paths.distinct, OBSERVATION)


def stream_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """City summary maintained batch by batch; return the final view."""
    paths = ViewPaths(run_folder(spark, "stream_city"))
    _run(start_fold(spark, table_topic(data_dir), paths, ("city",)))
    return city_view(spark, paths.city)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary maintained batch by batch; return the final view."""
    paths = ViewPaths(run_folder(spark, "stream_daily"))
    _run(start_fold(spark, table_topic(data_dir), paths, ("daily",)))
    return daily_view(spark, paths.daily)


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily view that starts from the archive and then takes in the topic batch by batch."""
    ensure_utc(spark)
    paths = ViewPaths(run_folder(spark, "incremental_daily"))
    fold_batch(spark, paths, read_table(spark, data_dir, "observations"), -1, ("daily",))
    _run(start_fold(spark, table_topic(data_dir), paths, ("daily",)))
    return summaries.order_daily(daily_view(spark, paths.daily))


# ---------------------------------------------------------------------------
# Latest conditions


def start_latest_conditions(spark: SparkSession, source: TopicSource, paths: ViewPaths,
                            trigger: Trigger | None = None) -> StreamingQuery:
    """Keep each batch's latest readings per city."""
    ensure_utc(spark)

    def handle(raw: DataFrame, batch_id: int) -> None:
        if not raw.isEmpty():
            write_batch_partition(summaries.latest_conditions(parse_observations(raw, keep=())), paths.latest, batch_id)

    return _start(read_topic_stream(spark, source), handle, paths.checkpoint, trigger)


def latest_view(spark: SparkSession, path: str) -> DataFrame:
    """The latest readings per city over all batches."""
    return summaries.latest_conditions(read_written(spark, path, OBSERVATION))


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per city over the whole stream."""
    paths = ViewPaths(run_folder(spark, "stream_latest"))
    _run(start_latest_conditions(spark, table_topic(data_dir), paths))
    return latest_view(spark, paths.latest)


# ---------------------------------------------------------------------------
# Time-series points merged by identity

_PLACE = "timestamp:timestamp,partition:int,offset:long"
POINT_PARTIALS = (f"time long, city_name string, country string, points long, complete struct<{_PLACE},"
                  + ",".join(f"{m}:double" for m in MEASURES) + ">, "
                  + ", ".join(f"{m} struct<{_PLACE},value:double>" for m in MEASURES))


def point_partials(batch: DataFrame) -> DataFrame:
    """Per point identity: how many points, and each field's last value with its place in the topic.

    Of the messages that have all measures only the last one counts.  It is kept
    whole in ``complete``, so its place is stored once and not for each field.
    Messages that lack a measure leave their fields' last values in the columns
    of those fields.
    """
    valid = {m: F.col(m).isNotNull() & ~F.isnan(m) for m in MEASURES}
    complete = functools.reduce(Column.__and__, valid.values())
    last = [F.max(F.when(~complete & valid[m], F.struct(*BROKER_ORDER, F.col(m).alias("value")))).alias(m) for m in MEASURES]
    return (batch.where(F.col("datetime").isNotNull()).withColumn("time", pt.point_seconds(F.col("datetime")))
            .groupBy("time", "city_name", "country")
            .agg(F.count_if(functools.reduce(Column.__or__, valid.values())).alias("points"),
                 F.max(F.when(complete, F.struct(*BROKER_ORDER, *MEASURES))).alias("complete"), *last)
            .where(F.col("points") > 0))


def points_view(spark: SparkSession, path: str, measurement: str = DEFAULT_MEASUREMENT) -> DataFrame:
    """The merged points over all batches: each field's last value, from a complete message or from another."""
    merged = read_written(spark, path, POINT_PARTIALS).groupBy("time", "city_name", "country").agg(
        F.sum("points").alias("points"), *[F.max(c).alias(c) for c in ("complete", *MEASURES)])
    complete = F.col("complete")

    def last(m: str) -> Column:
        rival = F.struct(*[complete[c].alias(c) for c in BROKER_ORDER], complete[m].alias("value"))
        return (F.when(F.col(m).isNull(), complete[m]).when(complete.isNull(), F.col(m)["value"])
                .otherwise(F.greatest(m, rival)["value"]))

    return merged.select(
        F.lit(measurement).alias("measurement"), "time",
        pt.tags_map(F.col("city_name"), F.col("country")).alias("tags"),
        pt.fields_map({m: last(m) for m in MEASURES}).alias("fields"), "points")


def start_points_feed(spark: SparkSession, source: TopicSource, paths: ViewPaths,
                      trigger: Trigger | None = None) -> StreamingQuery:
    """Keep merged points current; each field keeps its latest value by broker order."""
    ensure_utc(spark)

    def handle(raw: DataFrame, batch_id: int) -> None:
        if not raw.isEmpty():
            write_batch_partition(point_partials(parse_observations(raw, tuple(BROKER_ORDER))), paths.points, batch_id)

    return _start(read_topic_stream(spark, source), handle, paths.checkpoint, trigger)


def stream_points_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged points maintained from the topic stream."""
    paths = ViewPaths(run_folder(spark, "stream_points"))
    _run(start_points_feed(spark, table_topic(data_dir), paths))
    return points_view(spark, paths.points)
