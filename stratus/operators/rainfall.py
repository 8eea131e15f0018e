"""Rain over time: wet periods and daily amounts without double counting.

A reading's ``rain`` is the amount of the hour before it.  Readings follow each
other within a city, so each step looks at neighbours in time.  A busy city is
split into days first; only what is left at the edges of days meets in one place,
which is a few rows per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000  # microseconds
_DAY = 24 * _HOUR
CITY = ["city_name", "country"]


def _rain_instants(distinct_rows: DataFrame, least: float, strictly: bool) -> DataFrame:
    """One row per city and instant with usable rain: ``t``, readings, peak and mean."""
    rain = F.col("rain")
    wanted = (rain > least) if strictly else (rain >= least)
    return (distinct_rows.where(F.col("city_name").isNotNull() & F.col("datetime").isNotNull() & ~F.isnan(rain) & wanted)
            .groupBy(*CITY, F.unix_micros("datetime").alias("t"))
            .agg(F.count(F.lit(1)).alias("readings"), F.max(rain).alias("peak"), F.avg(rain).alias("mean"))
            .withColumn("day", F.floor(F.col("t") / _DAY)))


def _merged(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Join spans (``start``, ``end``) of one key that overlap or touch."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col("start"), 0).otherwise(1)
    return (spans.withColumn("_opens", opens).withColumn("_period", F.sum("_opens").over(order))
            .groupBy(*keys, "_period")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("readings").alias("readings"),
                 F.max("peak").alias("peak")).drop("_period"))


def wet_periods(distinct_rows: DataFrame) -> DataFrame:
    """Continuous rain per city: start, end, readings and peak of each period."""
    spans = _rain_instants(distinct_rows, 0.0, True).select(
        *CITY, "day", (F.col("t") - _HOUR).alias("start"), F.col("t").alias("end"), "readings", "peak")
    periods = _merged(_merged(spans, [*CITY, "day"]), CITY)
    return periods.select(*CITY, F.timestamp_micros("start").alias("start_at"), F.timestamp_micros("end").alias("end_at"),
                          "readings", F.col("peak").alias("peak_rain"))


def daily_rainfall(distinct_rows: DataFrame) -> DataFrame:
    """Seconds covered by readings and rain fallen per city and UTC day.

    A reading stands for the time since the one before it, an hour at most, and
    brings that share of its hourly amount.  Time before midnight counts for the
    day before.
    """
    instants = _rain_instants(distinct_rows, 0.0, False)
    lasts = instants.groupBy(*CITY, "day").agg(F.max("t").alias("last"))
    before = lasts.select(F.col("city_name").alias("_city"), F.col("country").alias("_country"), F.col("day").alias("_day"),
                          F.lag("last").over(Window.partitionBy(*CITY).orderBy("day")).alias("before"))
    same = ((F.col("city_name") == F.col("_city")) & F.col("country").eqNullSafe(F.col("_country"))
            & (F.col("day") == F.col("_day")))
    previous = F.coalesce(F.lag("t").over(Window.partitionBy(*CITY, "day").orderBy("t")), F.col("before"))
    span = F.least(F.lit(_HOUR), F.coalesce(F.col("t") - previous, F.lit(_HOUR)))
    steps = instants.join(before, same).withColumn("span", span)
    today = F.least(F.col("span"), F.col("t") - F.col("day") * _DAY)
    parts = F.explode(F.array(F.struct(F.col("day").alias("on"), today.alias("us")),
                              F.struct((F.col("day") - 1).alias("on"), (F.col("span") - today).alias("us"))))
    return (steps.select(*CITY, "mean", parts.alias("p")).where("p.us > 0")
            .groupBy(*CITY, F.date_from_unix_date(F.col("p.on").cast("int")).alias("date"))
            .agg((F.sum("p.us") / 1e6).alias("covered_s"), F.sum(F.col("mean") * F.col("p.us") / _HOUR).alias("rain_mm")))
