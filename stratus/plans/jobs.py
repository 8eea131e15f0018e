"""Jobs that write: view refresh, archive layout, producers and point backfill.

Each job takes its output locations as arguments; when they are left out a
new folder under the session's shared root is used (see
``stratus.session.run_folder``), which is what the ``(spark, data_dir)``
entry points do.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import utc_date
from stratus.operators import forecast as fc
from stratus.operators import observations as obs_ops
from stratus.operators import points
from stratus.operators import responses as resp_ops
from stratus.operators import summaries
from stratus.operators.messages import parse_observations
from stratus.schemas import OBSERVATION, OBSERVATION_COLUMNS
from stratus.session import ensure_utc, run_folder
from stratus.sinks import TopicTarget, path_exists, publish_messages, read_back, write_lines, write_view
from stratus.sources import read_table
from stratus.sources.tables import read_archive


@dataclass
class ViewTargets:
    """Where the two summary views go (``fmt`` and options per writer)."""

    city_path: str
    daily_path: str
    fmt: str = "parquet"
    city_options: dict | None = None
    daily_options: dict | None = None


def refresh_summary_views(spark: SparkSession, archive_path: str, targets: ViewTargets) -> bool:
    """Recompute both views from the whole archive and replace them.

    Returns False, touching nothing, when the archive is missing or empty.
    One pass de-duplicates the archive and reduces it to city-day partials
    (extremes, sums and counts); only those small partials are cached, and
    both views come from them: the daily view directly (ordered by day),
    the city view as their roll-up.
    """
    ensure_utc(spark)
    try:
        archive = read_archive(spark, archive_path)
        if archive.isEmpty():
            return False
    except Exception as exc:  # a missing folder is "no archive yet"
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
    partials = summaries.daily_partials(obs_ops.distinct_observations(archive)).persist()
    try:
        write_view(summaries.city_from_partials(partials), targets.city_path, targets.fmt,
                   targets.city_options)
        write_view(summaries.order_daily(summaries.daily_from_partials(partials)), targets.daily_path,
                   targets.fmt, targets.daily_options)
    finally:
        partials.unpersist()
    return True


def summary_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the city and daily views from the archive; return the city view."""
    out = run_folder(spark, "summary_views")
    targets = ViewTargets(f"{out}/city_summary", f"{out}/daily_summary")
    from stratus.sources.tables import table_path

    refresh_summary_views(spark, table_path(data_dir, "observations"), targets)
    return read_view(spark, targets.city_path, CITY_VIEW)


CITY_VIEW = ("city_name string, country string, avg_temp double, max_temp double, min_temp double, "
             "avg_humidity double, total_rain double")
DAILY_VIEW = ("city_name string, country string, date date, daily_high_temp double, daily_low_temp double, "
              "daily_total_rain double")


def read_view(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A written view; no rows if it was never written."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def rewrite_by_date(spark: SparkSession, archive: DataFrame, path: str) -> None:
    """Rewrite the archive partitioned by UTC event date (null dates kept).

    Rows are rebalanced on their date, so a day gets few files, and adaptive
    execution splits a busy day over several tasks.
    """
    dated = archive.select(*OBSERVATION_COLUMNS).withColumn("date", utc_date(F.col("datetime")))
    write_view(dated.hint("rebalance", "date"), path, partition_by=["date"])


def archive_date_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive rewritten by UTC date, read back with its date column."""
    ensure_utc(spark)
    out = run_folder(spark, "archive_by_date")
    rewrite_by_date(spark, read_table(spark, data_dir, "observations"), out)
    schema = T.StructType(OBSERVATION.fields + [T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(out)


def repair_gaps(parsed: DataFrame, archive: DataFrame, repairs_path: str) -> str:
    """Append the topic's rows that the archive lacks; return the folder of this run's rows.

    The archive is ``archive`` and everything in ``repairs_path``, so a second
    run finds nothing to add.
    """
    earlier = read_view(parsed.sparkSession, repairs_path, OBSERVATION)
    added = f"{repairs_path}/repair_id={uuid.uuid4().hex}"
    write_view(obs_ops.missing_rows(parsed, archive.select(*OBSERVATION_COLUMNS).union(earlier.select(*OBSERVATION_COLUMNS))), added)
    return added


def archive_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages' readings that the archive lacked, appended beside it."""
    ensure_utc(spark)
    parsed = parse_observations(read_table(spark, data_dir, "messages"), keep=())
    added = repair_gaps(parsed, read_table(spark, data_dir, "observations"), f"{run_folder(spark, 'gap_repair')}/repairs")
    return read_view(spark, added, OBSERVATION)


def archive_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive rewritten with the location list's names for variant labels."""
    out = f"{run_folder(spark, 'label_repair')}/archive"
    write_view(obs_ops.repair_labels(read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "locations")), out)
    return read_view(spark, out, OBSERVATION)


def publish_current_conditions(responses: DataFrame, target: TopicTarget, quarantine_path: str) -> None:
    """Validate responses, quarantine rejects, publish keyed observation messages.

    The validated responses are cached once (memory, spilling to disk) and
    written to both outputs; measured, this is three times faster than
    parsing the bodies once per output.  Messages carry their ``response_id``:
    after a crash the whole table can be published again, and only the missing
    messages are added.
    """
    payload = resp_ops.with_payload(responses).persist()
    try:
        rejects = payload.where(F.col("reason").isNotNull()).select("response_id", "location_id", "reason")
        write_view(rejects, quarantine_path)
        accepted = payload.where(F.col("reason").isNull())
        publish_messages(resp_ops.encode_messages(accepted), target, ["response_id"])
    finally:
        payload.unpersist()


def current_conditions_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the responses of a data folder; return what was published."""
    ensure_utc(spark)
    out = run_folder(spark, "current_conditions")
    target = TopicTarget(path=f"{out}/topic")
    publish_current_conditions(read_table(spark, data_dir, "responses"), target, f"{out}/rejected")
    return read_back(spark, target.path).select("response_id", "key", "value")


def rebuild_archive(responses: DataFrame, archive_path: str, targets: ViewTargets, quarantine_path: str) -> None:
    """Replace the archive and both views by what the raw poll log gives.

    The responses are parsed as the producer does, without a detour over
    messages, and the views are read from the new archive.
    """
    write_view(resp_ops.rejected_responses(responses), quarantine_path)
    accepted = resp_ops.accepted_payloads(responses)
    write_view(resp_ops.normalize_current(accepted).drop("response_id"), archive_path)
    refresh_summary_views(responses.sparkSession, archive_path, targets)


def rebuild_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild archive and views from a folder's responses; return the ordered daily view."""
    ensure_utc(spark)
    out = run_folder(spark, "rebuild")
    targets = ViewTargets(f"{out}/city_summary", f"{out}/daily_summary")
    rebuild_archive(read_table(spark, data_dir, "responses"), f"{out}/archive", targets, f"{out}/rejected")
    return summaries.order_daily(read_view(spark, targets.daily_path, DAILY_VIEW))


def publish_forecasts(blocks: DataFrame, target: TopicTarget, quarantine_path: str) -> None:
    """Reject ragged blocks whole, unnest the rest and publish one message per hour."""
    blocks = blocks.persist()
    try:
        write_view(fc.block_rejects(blocks), quarantine_path)
        publish_messages(fc.forecast_message_columns(fc.forecast_rows(blocks)), target, ["block_id", "datetime"])
    finally:
        blocks.unpersist()


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecast blocks of a data folder; return what was published."""
    ensure_utc(spark)
    out = run_folder(spark, "forecast_publish")
    target = TopicTarget(path=f"{out}/topic")
    publish_forecasts(read_table(spark, data_dir, "forecast_blocks"), target, f"{out}/rejected")
    return read_back(spark, target.path).select("block_id", "datetime", "key", "value")


def backfill_store(spark: SparkSession, archive: DataFrame, store_path: str) -> DataFrame:
    """Rebuild the point store from the archive; returns the merged points.

    The merged points are as large as the timed archive, so they are not
    cached: the store is written in one pass, and the returned DataFrame is
    computed again only if the caller acts on it.
    """
    merged = points.backfill_points(archive)
    write_lines(merged.select(points.line_protocol(merged).alias("line")), store_path)
    return merged


def timeseries_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged points of the archive, written to a line-protocol store."""
    ensure_utc(spark)
    out = run_folder(spark, "timeseries_backfill")
    return backfill_store(spark, read_table(spark, data_dir, "observations"), out)


# ---------------------------------------------------------------------------
# SQL over the tables (DuckDB dialect).

ARCHIVE_LABEL_REPAIR_SQL = """
WITH names AS (SELECT DISTINCT name FROM locations),
keys AS (SELECT lower(trim(name, ' ')) AS key, min(name) AS listed FROM names GROUP BY 1 HAVING count(*) = 1)
SELECT CASE WHEN city_name IN (SELECT name FROM names) THEN city_name ELSE coalesce(listed, city_name) END AS city_name,
       datetime, temperature, humidity, wind_speed, cloud_cover, visibility, air_pressure, air_pressure_sea_level,
       air_pressure_ground_level, apparent_temperature, wind_direction, rain, country
FROM observations LEFT JOIN keys ON lower(trim(city_name, ' ')) = key
"""

ARCHIVE_DATE_LAYOUT_SQL = """
SELECT city_name, datetime, temperature, humidity, wind_speed, cloud_cover, visibility,
       air_pressure, air_pressure_sea_level, air_pressure_ground_level, apparent_temperature,
       wind_direction, rain, country, CAST(timezone('UTC', datetime) AS DATE) AS date
FROM observations
"""
