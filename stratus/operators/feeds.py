"""Poll health per location: status counts, freshness and response reuse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def status_report(responses: DataFrame) -> DataFrame:
    """Polls and first/last fetch time per location and status (null included)."""
    return responses.groupBy("location_id", "status").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def retry_report(answers: DataFrame) -> DataFrame:
    """Requests, attempts and failures per service, location and address.

    Every row of ``answers`` is one attempt; the attempts of one address at one
    tick are one request.  It recovered if an attempt failed and another did
    not, and was given up if all failed.  Both groupings combine map-side.
    """
    failed = F.col("status").isNull() | (F.col("status") < 200) | (F.col("status") >= 400)
    requests = answers.groupBy("service", "location_id", "url", "tick").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failed"))
    return requests.groupBy("service", "location_id", "url").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed_attempts"),
        (F.sum("failed") / F.sum("attempts")).alias("error_rate"),
        F.count_if((F.col("failed") > 0) & (F.col("failed") < F.col("attempts"))).alias("recovered"),
        F.count_if(F.col("failed") == F.col("attempts")).alias("given_up"))


def longest_gaps(events: DataFrame, key: str, ts: str, bucket_s: int = 3600) -> DataFrame:
    """The largest difference between consecutive ``ts`` values per ``key``.

    A window over a whole key would put one busy key into one task.  The
    times are split into fixed buckets instead: gaps inside a bucket come
    from a window over (key, bucket), gaps across buckets from a window over
    the per-bucket first/last times, which are few.  Returns ``key`` and
    ``max_gap_us`` (null with fewer than two events).
    """
    micros = F.unix_micros(F.col(ts))
    with_bucket = events.select(F.col(key), micros.alias("_t")).withColumn(
        "_b", F.floor(F.col("_t") / (bucket_s * _MICROS)))
    inner_w = Window.partitionBy(key, "_b").orderBy("_t")
    inner = (
        with_bucket.withColumn("_gap", F.col("_t") - F.lag("_t").over(inner_w))
        .groupBy(key, "_b")
        .agg(F.max("_gap").alias("_inner"), F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    )
    outer_w = Window.partitionBy(key).orderBy("_b")
    per_bucket = inner.withColumn("_cross", F.col("_first") - F.lag("_last").over(outer_w))
    return per_bucket.groupBy(key).agg(
        F.greatest(F.max("_inner"), F.max("_cross")).alias("max_gap_us"))


def feed_freshness(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Polls, successful polls, last success and longest gap per location."""
    ok = F.col("status") == 200
    counts = responses.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(ok).alias("ok_polls"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok_at"),
    )
    gaps = longest_gaps(responses.where(ok), "location_id", "fetched_at")
    return (
        locations.select("location_id")
        .join(counts, "location_id", "left")
        .join(gaps, "location_id", "left")
        .select(
            "location_id",
            F.coalesce("polls", F.lit(0)).alias("polls"),
            F.coalesce("ok_polls", F.lit(0)).alias("ok_polls"),
            "last_ok_at",
            F.floor(F.col("max_gap_us") / _MICROS).cast("long").alias("longest_gap_s"),
        )
    )


def response_reuse(locations: DataFrame, responses: DataFrame,
                   now: datetime | Column | None = None, ttl_s: int = 3600) -> DataFrame:
    """Whether each location has a successful response younger than ``ttl_s``.

    ``now`` defaults to the latest fetch time in ``responses`` (a scalar
    subquery).  The freshest usable response wins, ties to the larger id.
    """
    if now is None:
        now_col = responses.select(F.max("fetched_at")).scalar()
    elif isinstance(now, Column):
        now_col = now
    else:
        now_col = F.lit(now).cast("timestamp")
    usable = responses.where(
        (F.col("status") == 200)
        & (F.col("fetched_at") <= now_col)
        & (F.col("fetched_at") > now_col - F.make_interval(secs=F.lit(ttl_s)))
    )
    best = usable.groupBy("location_id").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("reused_response_id"))
    return (
        locations.select("location_id").join(best, "location_id", "left")
        .select("location_id", F.col("reused_response_id").isNull().alias("needs_fetch"),
                "reused_response_id")
    )
