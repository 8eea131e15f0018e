"""Batch reports over the observation topic (messages in the reader's layout)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import utc_date
from stratus.operators import approx, messages as msg_ops, observations as obs_ops, points, summaries
from stratus.schemas import DEFAULT_MEASUREMENT, OBSERVATION_COLUMNS
from stratus.session import ensure_utc
from stratus.sources import read_table

# Broker order of messages: append time, then partition, then offset.
BROKER_ORDER = ["timestamp", "partition", "offset"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "messages")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value bytes as JSON text with the message position."""
    return msg_ops.decode_values(_messages(spark, data_dir))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message from the earliest offset, key and value as text."""
    return msg_ops.replay_text(_messages(spark, data_dir))


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed to the 14-column observation row."""
    return msg_ops.parse_observations(_messages(spark, data_dir))


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose value is not a readable JSON object."""
    return msg_ops.malformed_messages(_messages(spark, data_dir))


def batch_counts_of(parsed: DataFrame, measurement: str = DEFAULT_MEASUREMENT) -> DataFrame:
    """Received, timed, point and archived counts of one batch, in one pass."""
    has_field = F.lit(False)
    for m in OBSERVATION_COLUMNS[2:-1]:
        has_field = has_field | (F.col(m).isNotNull() & ~F.isnan(m))
    timed = F.col("datetime").isNotNull()
    return parsed.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(timed).alias("with_time"),
        F.count_if(timed & has_field).alias("points"),
        F.count(F.lit(1)).alias("archived"),
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four bookkeeping counts of the topic taken as one batch."""
    return batch_counts_of(msg_ops.parse_observations(_messages(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str, late_s: int = 3600) -> DataFrame:
    """Per city-day: messages reaching the broker more than ``late_s`` late."""
    parsed = msg_ops.parse_observations(_messages(spark, data_dir), keep=("timestamp",))
    delay_us = F.unix_micros("timestamp") - F.unix_micros("datetime")
    return (
        parsed.where(F.col("datetime").isNotNull())
        .withColumn("_delay", delay_us)
        .where(F.col("_delay") > late_s * 1_000_000)
        .groupBy("city_name", "country", utc_date(F.col("datetime")).alias("date"))
        .agg(F.count(F.lit(1)).alias("late_messages"),
             F.floor(F.max("_delay") / 1_000_000).cast("long").alias("max_delay_s"))
    )


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, low and rain per city on the local day written in each message."""
    m = _messages(spark, data_dir)
    raw_time = F.from_json(F.col("value").cast("string"), "datetime string")["datetime"]
    rows = msg_ops.parse_observations(m, keep=("value",)).withColumn("_raw", raw_time).drop("value")
    local = (
        F.when(F.col("datetime").isNull(), F.lit(None).cast("date"))
        .when(F.col("_raw").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T"),
              F.to_date(F.substring("_raw", 1, 10)))
        .otherwise(utc_date(F.col("datetime")))
    )
    return summaries.local_day_summary(rows.withColumn("local_date", local))


def combined_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """City summary over the archive plus the newly arrived messages."""
    archive = read_table(spark, data_dir, "observations").select(*OBSERVATION_COLUMNS)
    arrived = msg_ops.parse_observations(_messages(spark, data_dir), keep=())
    return summaries.city_summary(obs_ops.distinct_observations(archive.unionByName(arrived)))


def frequent_feeds(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """City labels carrying at least ``share`` of all messages."""
    messages = _messages(spark, data_dir)
    return approx.frequent_labels(msg_ops.parse_observations(messages, keep=()), messages, share)


def observation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed message as a time-series point."""
    return points.observation_points(msg_ops.parse_observations(_messages(spark, data_dir)))


def merged_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points merged by identity, the last value of each field winning."""
    parsed = msg_ops.parse_observations(_messages(spark, data_dir), keep=tuple(BROKER_ORDER))
    return points.merge_points(parsed, BROKER_ORDER)


def point_lines_of(point_rows: DataFrame) -> DataFrame:
    return point_rows.select("partition", "offset", points.line_protocol(point_rows).alias("line"))


def point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point rendered as a line-protocol line."""
    return point_lines_of(observation_points(spark, data_dir))


# ---------------------------------------------------------------------------
# SQL over the tables (DuckDB dialect) for the parts SQL can state exactly.

DECODE_MESSAGES_SQL = """
SELECT "partition", "offset", decode(value) AS json_str FROM messages
"""

TOPIC_REPLAY_SQL = """
SELECT "partition", "offset", decode(key) AS key_text, decode(value) AS value_text FROM messages
"""
