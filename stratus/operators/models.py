"""Learned views of the archive: robust anomaly flags and a one-hour nowcast.

Both are fitted with aggregates (quantile sketches, sums of products) over
keyed groups, and applied with joins against those small fitted tables, so
they run as ordinary Spark stages at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import utc_hour
from stratus.operators.quality import MEASURE_RANGES
from stratus.schemas import MEASURES
from stratus.session import cut_lineage

_HOUR_US = 3_600_000_000


def _judged(measure: str, threshold: float, min_scale_share: float) -> Column:
    """What :func:`reading_anomalies` tells of one measure; ``reason`` is null if it is sound."""
    value, (low, high), q = F.col(measure), MEASURE_RANGES[measure], F.col(f"_q_{measure}")
    z = (value - q[1]) / F.greatest((q[2] - q[0]) / 1.349, F.lit((high - low) * min_scale_share))
    reason = (F.when(F.isnan(value), "not_a_number")
              .when((value < low) | (value > high), "out_of_range"))
    if measure != "wind_direction":
        reason = reason.when(F.abs(z) > threshold, "outlier")
    return F.struct(F.lit(measure).alias("measure"), value.alias("value"), q[1].alias("median"), z.alias("robust_z"),
                    reason.alias("reason"))


def reading_anomalies(distinct_rows: DataFrame, threshold: float = 6.0,
                      min_scale_share: float = 0.02) -> DataFrame:
    """Readings far from their city's usual values, or physically impossible.

    Per city, country and measure the median and inter-quartile range are
    learned (quantile sketch, NaN excluded).  A value is flagged
    ``not_a_number``, ``out_of_range`` (outside the physical range) or
    ``outlier`` when its robust z-score ``(value - median) / scale`` exceeds
    ``threshold``, with ``scale = max(IQR / 1.349, min_scale_share * width)``
    and ``width`` the measure's physical range (so capped or constant
    measures, such as visibility at its 10 km ceiling, do not flag every
    small change).  Wind direction is circular and only range-checked.

    All measures of a city are learned into one row, and only flagged values
    become rows of their own.
    """
    timed = distinct_rows.where(F.col("city_name").isNotNull() & F.col("datetime").isNotNull())
    usual = timed.groupBy(F.col("city_name").alias("_city"), F.col("country").alias("_country")).agg(*[
        F.percentile_approx(F.when(~F.isnan(m), F.col(m)), [0.25, 0.5, 0.75], 1000).alias(f"_q_{m}") for m in MEASURES])
    same_city = (F.col("city_name") == F.col("_city")) & F.col("country").eqNullSafe(F.col("_country"))
    judged = F.array(*[_judged(m, threshold, min_scale_share) for m in MEASURES])
    flagged = F.explode(F.filter(judged, lambda x: x["reason"].isNotNull()))
    return timed.join(usual, same_city).select("city_name", "country", "datetime", flagged.alias("_f")).select(
        "city_name", "country", "datetime", "_f.*")


def hourly_temperatures(distinct_rows: DataFrame) -> DataFrame:
    """Mean plausible temperature per city, country and UTC hour."""
    lo, hi = MEASURE_RANGES["temperature"]
    t = F.col("temperature")
    return (
        distinct_rows.where(F.col("city_name").isNotNull() & F.col("datetime").isNotNull()
                            & t.isNotNull() & ~F.isnan(t) & (t >= lo) & (t <= hi))
        .groupBy("city_name", "country", utc_hour(F.col("datetime")).alias("hour"))
        .agg(F.avg("temperature").alias("t"))
    )


def _shift(series: DataFrame, hours: int, name: str) -> DataFrame:
    """The series keyed ``hours`` earlier, with renamed keys for joining."""
    return series.select(F.col("city_name").alias(f"{name}_city"), F.col("country").alias(f"{name}_country"),
                         F.timestamp_micros(F.unix_micros("hour") - hours * _HOUR_US).alias(f"{name}_hour"),
                         F.col("t").alias(name))


def _on(left_keys: list[str], right_prefix: str):
    return [F.col(left_keys[0]) == F.col(f"{right_prefix}_city"),
            F.col(left_keys[1]).eqNullSafe(F.col(f"{right_prefix}_country")),
            F.col(left_keys[2]) == F.col(f"{right_prefix}_hour")]


def _hour_of_day(col: str):
    return (F.pmod(F.unix_seconds(F.col(col)), F.lit(86400)) / 3600).cast("int")


def temperature_nowcast(distinct_rows: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Per city: one-hour-ahead temperature model against persistence.

    Hourly means give, for each hour with a previous and a next hour, the
    change into the hour and the change to the next one.  On the earlier
    ``train_fraction`` of hours the model learns, per city, the mean change
    into each hour of day (the daily cycle) and an AR(1) coefficient on the
    remaining change (least squares from sums of products).  On the later
    hours it predicts ``t + cycle(next) + c * (change - cycle(now))`` and is
    scored by mean absolute error next to persistence (``t``).
    """
    keys = ["city_name", "country", "hour"]
    series = hourly_temperatures(distinct_rows)
    prev = _shift(series, -1, "t_prev")
    nxt = _shift(series, 1, "t_next")
    pairs = (series.join(prev, _on(keys, "t_prev"), "inner")
             .join(nxt, _on(keys, "t_next"), "inner"))
    pairs = pairs.select(
        "city_name", "country", "hour", "t",
        (F.col("t") - F.col("t_prev")).alias("d_now"), (F.col("t_next") - F.col("t")).alias("d_next"),
        _hour_of_day("hour").alias("hod"))
    # One row per city-hour: small next to the archive, and reused by the
    # fit, the cycle and the scoring, so it is materialised once.
    pairs = cut_lineage(pairs)
    cutoff = pairs.select(F.percentile_approx(F.unix_seconds("hour"), train_fraction, 10000)).scalar()
    train = pairs.where(F.unix_seconds("hour") < cutoff)
    test = pairs.where(F.unix_seconds("hour") >= cutoff)
    cycle = train.groupBy("city_name", "country", F.pmod(F.col("hod") + 1, F.lit(24)).alias("hod")).agg(
        F.avg("d_next").alias("m"))
    city_keys = ["city_name", "country"]

    def with_cycle(df: DataFrame, hod_expr, name: str) -> DataFrame:
        c = cycle.select(F.col("city_name").alias("_c"), F.col("country").alias("_k"),
                         F.col("hod").alias("_h"), F.col("m").alias(f"_{name}"))
        cond = [F.col("city_name") == F.col("_c"), F.col("country").eqNullSafe(F.col("_k")),
                hod_expr == F.col("_h")]
        return (df.join(c, cond, "left")
                .withColumn(name, F.coalesce(F.col(f"_{name}"), F.lit(0.0)))
                .drop("_c", "_k", "_h", f"_{name}"))

    def deseasoned(df: DataFrame) -> DataFrame:
        df = with_cycle(df, F.col("hod"), "m_now")
        return with_cycle(df, F.pmod(F.col("hod") + 1, F.lit(24)), "m_next")

    fitted = deseasoned(train).groupBy(*city_keys).agg(
        F.count(F.lit(1)).alias("train_hours"),
        F.sum((F.col("d_now") - F.col("m_now")) * (F.col("d_next") - F.col("m_next"))).alias("sxy"),
        F.sum((F.col("d_now") - F.col("m_now")) ** 2).alias("sxx"))
    fitted = fitted.select(*city_keys, "train_hours",
                           F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(0.0).alias("c"))
    fitted = fitted.withColumnRenamed("city_name", "_fc").withColumnRenamed("country", "_fk")
    cond = [F.col("city_name") == F.col("_fc"), F.col("country").eqNullSafe(F.col("_fk"))]
    scored = deseasoned(test).join(fitted, cond, "inner").drop("_fc", "_fk")
    forecast = F.col("t") + F.col("m_next") + F.col("c") * (F.col("d_now") - F.col("m_now"))
    return scored.groupBy(*city_keys).agg(
        F.first("train_hours").alias("train_hours"),
        F.count(F.lit(1)).alias("test_hours"),
        F.first("c").alias("ar_coefficient"),
        F.avg(F.abs(forecast - F.col("t") - F.col("d_next"))).alias("model_mae"),
        F.avg(F.abs(F.col("d_next"))).alias("persistence_mae"),
    ).withColumn("skill", F.when(F.col("persistence_mae") > 0,
                                 1 - F.col("model_mae") / F.col("persistence_mae")))
