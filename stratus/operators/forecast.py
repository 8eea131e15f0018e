"""Hourly forecast blocks: validation, unnesting, encoding and comparison.

A block holds a time axis (``start_s`` inclusive, ``end_s`` exclusive,
``step_s``) and twelve parallel arrays.  A block is valid only when every
array is present and has one value per axis time; an invalid block is
rejected whole.  Unnesting zips the arrays and explodes them with their
position, so a block becomes its rows inside one task, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import json_number, json_string, utc_date, utc_hour
from stratus.schemas import FORECAST_MEASURES

_MICROS = 1_000_000


def axis_length() -> Column:
    """Number of axis times; 0 when the end is not after the start.

    A non-positive step with a non-empty span gives null (an endless axis,
    which no array can match).
    """
    span = F.col("end_s") - F.col("start_s")
    return (
        F.when(span <= 0, F.lit(0))
        .when(F.col("step_s") > 0, F.ceil(span / F.col("step_s")).cast("long"))
    )


def block_reason() -> Column:
    """``missing_array``, ``length_mismatch`` or null for a valid block."""
    missing = F.lit(False)
    mismatch = F.lit(False)
    n = axis_length()
    for m in FORECAST_MEASURES:
        missing = missing | F.col(m).isNull()
        mismatch = mismatch | F.coalesce(F.size(m).cast("long") != n, F.lit(True))
    return F.when(missing, F.lit("missing_array")).when(mismatch, F.lit("length_mismatch"))


def block_rejects(blocks: DataFrame) -> DataFrame:
    """Blocks dropped whole, with their reason."""
    return (blocks.withColumn("reason", block_reason()).where(F.col("reason").isNotNull())
            .select("block_id", "location_id", "reason"))


def forecast_rows(blocks: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per valid block and axis time with its twelve measures."""
    valid = blocks.where(block_reason().isNull())
    zipped = valid.select(
        "block_id", "location_id", "city_name", "start_s", "step_s", *extra,
        F.posexplode(F.arrays_zip(*[F.col(m) for m in FORECAST_MEASURES])).alias("k", "v"),
    )
    return zipped.select(
        "block_id", "location_id", "city_name",
        F.timestamp_seconds(F.col("start_s") + F.col("k") * F.col("step_s")).alias("datetime"),
        *[F.col("v")[m].alias(m) for m in FORECAST_MEASURES],
        *extra,
    )


def forecast_message_columns(rows: DataFrame) -> DataFrame:
    """Key (``YYYY-MM-DD HH:MM:SS+00:00``) and JSON value of each forecast row.

    Requires the session zone to be UTC.
    """
    key = F.concat(F.date_format("datetime", "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))
    time_text = F.concat(F.date_format("datetime", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
    parts = [F.lit('{"city_name":'), json_string(F.col("city_name")),
             F.lit(',"datetime":'), json_string(time_text)]
    for m in FORECAST_MEASURES:
        parts += [F.lit(f',"{m}":'), json_number(F.col(m))]
    value = F.concat(*parts, F.lit("}"))
    return rows.select("block_id", "datetime", key.cast("binary").alias("key"),
                       value.cast("binary").alias("value"))


def latest_per_hour(rows: DataFrame) -> DataFrame:
    """For each location and forecast time, the row of the latest fetch.

    ``max_by`` over (fetched_at, block_id) is a hash aggregate with partial
    aggregation; no window sort over all rows.  ``rows`` carries fetched_at.
    """
    payload = ["block_id", "city_name", "fetched_at", *FORECAST_MEASURES]
    best = rows.groupBy("location_id", "datetime").agg(
        F.max_by(F.struct(*payload), F.struct("fetched_at", "block_id")).alias("_row"))
    return best.select("location_id", "datetime", *[F.col(f"_row.{c}").alias(c) for c in payload])


def daily_outlook(latest: DataFrame) -> DataFrame:
    """Forecast high/low, rain and top rain probability per location and UTC day."""
    return (
        latest.withColumn("date", utc_date(F.col("datetime")))
        .groupBy("location_id", "date")
        .agg(
            F.max_by("city_name", "datetime").alias("city_name"),
            F.count(F.lit(1)).alias("steps"),
            F.max("temperature_2m").alias("high_temp"),
            F.min("temperature_2m").alias("low_temp"),
            F.sum("rain").alias("total_rain"),
            F.max("precipitation_probability").alias("max_precip_prob"),
        )
    )


def observed_hourly(distinct_rows: DataFrame) -> DataFrame:
    """Mean observed temperature and reading count per city label and UTC hour."""
    return (
        distinct_rows.where(F.col("datetime").isNotNull() & F.col("temperature").isNotNull()
                            & ~F.isnan("temperature"))
        .groupBy("city_name", utc_hour(F.col("datetime")).alias("hour"))
        .agg(F.avg("temperature").alias("observed_temp"), F.count(F.lit(1)).alias("readings"))
    )


def hourly_errors(latest: DataFrame, observed: DataFrame) -> DataFrame:
    """Latest forecast temperature against the observed hourly mean.

    Both sides are aggregates keyed by (label, hour): the observations are
    reduced to one row per city-hour before the join, so the join moves
    city-hours, not readings.
    """
    forecasts = latest.where(
        (F.pmod(F.unix_micros("datetime"), F.lit(3600 * _MICROS)) == 0)
        & F.col("temperature_2m").isNotNull() & ~F.isnan("temperature_2m")
    ).select("location_id", F.col("datetime").alias("hour"), "city_name", "fetched_at",
             F.col("temperature_2m").alias("forecast_temp"))
    joined = forecasts.join(observed, ["city_name", "hour"], "inner")
    return joined.select(
        "location_id", "hour", "city_name", "forecast_temp", "observed_temp", "readings",
        (F.col("forecast_temp") - F.col("observed_temp")).alias("error"), "fetched_at",
    )


def skill_by_lead(errors: DataFrame) -> DataFrame:
    """Mean absolute error and bias by whole lead day (hour minus fetch time)."""
    lead_s = (F.unix_micros("hour") - F.unix_micros("fetched_at")) / _MICROS
    return (
        errors.withColumn("lead_day", F.floor(lead_s / 86400).cast("long"))
        .groupBy("lead_day")
        .agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.abs("error")).alias("mean_abs_error"),
             F.avg("error").alias("bias"))
    )


def calibrated_outlook(latest: DataFrame, errors: DataFrame, now: Column) -> DataFrame:
    """Coming forecasts less the median error that their location had before ``now``.

    Only hours that had ended by then count, so later observations change
    nothing.  A location without such hours keeps its forecast.
    """
    past = errors.where(F.unix_micros("hour") + 3600 * _MICROS <= F.unix_micros(now)).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.median("error").alias("bias"))
    coming = latest.where(F.col("datetime") > now).join(past, "location_id", "left")
    bias = F.coalesce("bias", F.lit(0.0))
    return coming.select("location_id", "datetime", "city_name", "fetched_at", F.col("temperature_2m").alias("forecast_temp"),
                         F.coalesce("pairs", F.lit(0)).alias("pairs"), bias.alias("bias"),
                         (F.col("temperature_2m") - bias).alias("corrected_temp"))


def rain_reliability(rows: DataFrame, distinct_rows: DataFrame) -> DataFrame:
    """How often it rained, by the probability that was forecast.

    ``rows`` carries ``fetched_at``.  Of each location's whole hours that were
    forecast before they began, the last forecast counts if its city has a rain
    reading in that hour.  Readings are reduced to city-hours before the join.
    """
    whole = (F.pmod(F.unix_micros("datetime"), F.lit(3600 * _MICROS)) == 0) & (F.col("datetime") > F.col("fetched_at"))
    chance = F.col("precipitation_probability")
    forecasts = latest_per_hour(rows.where(whole)).where(chance.isNotNull() & ~F.isnan(chance))
    observed = (distinct_rows.where(F.col("rain").isNotNull() & ~F.isnan("rain"))
                .groupBy("city_name", utc_hour(F.col("datetime")).alias("datetime")).agg(F.max("rain").alias("most")))
    return (forecasts.join(observed, ["city_name", "datetime"])
            .groupBy((F.floor(chance / 10) * 10).cast("long").alias("band"))
            .agg(F.count(F.lit(1)).alias("hours"), F.avg(chance).alias("mean_probability"),
                 (100 * F.count_if(F.col("most") > 0) / F.count(F.lit(1))).alias("wet_percent")))


def _canonical(arr: str) -> Column:
    # One NaN bit pattern and 0.0 for -0.0, so equal content compares equal.
    return F.transform(F.col(arr), lambda x: F.when(F.isnan(x), F.lit(float("nan"))).otherwise(x + 0.0))


def cache_repeats(blocks: DataFrame, window_s: int = 3600) -> DataFrame:
    """Blocks repeating an earlier same-content answer within ``window_s``.

    An earlier answer A of block B lies in B's time bucket (of ``window_s``)
    or the one before.  Each block therefore appears in its own bucket and,
    as a candidate only, in the next one; a range frame over (content,
    bucket) then finds the latest strictly earlier answer.  A content that
    is resent very often is split over its buckets instead of landing in
    one task.  Content is compared by its SHA-256, so the twelve arrays
    themselves are neither shuffled nor sorted.
    """
    from pyspark.sql import Window

    content = ["location_id", "start_s", "end_s", "step_s", "_content"]
    keyed = blocks.select(
        "block_id", "location_id", "start_s", "end_s", "step_s",
        F.unix_micros("fetched_at").alias("_t"),
        F.sha2(F.to_json(F.struct(*[_canonical(m).alias(m) for m in FORECAST_MEASURES])), 256).alias("_content"),
    ).withColumn("_bucket", F.floor(F.col("_t") / (window_s * _MICROS)))
    own = keyed.withColumn("_is_b", F.lit(True))
    carried = keyed.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_is_b", F.lit(False))
    w = (Window.partitionBy(*content, "_bucket").orderBy("_t")
         .rangeBetween(Window.unboundedPreceding, -1))
    prev = F.max(F.struct(F.col("_t"), F.col("block_id"))).over(w)
    found = (own.unionByName(carried).select("block_id", "_t", "_is_b", prev.alias("_prev"))
             .where(F.col("_is_b") & F.col("_prev").isNotNull()))
    gap_us = F.col("_t") - F.col("_prev._t")
    return found.where(gap_us <= window_s * _MICROS).select(
        "block_id", F.col("_prev.block_id").alias("previous_block_id"),
        F.floor(gap_us / _MICROS).cast("long").alias("gap_s"))
