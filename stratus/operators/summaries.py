"""Per-city, per-day and per-hour summaries of distinct archived readings.

Every aggregate here is per *reading*: a reading counts once however often
it was sampled, and the hourly rain figure of each distinct reading is
summed as it is, so several readings in one hour add up their one-hour
totals.  Null labels form their own groups; NaN is the greatest value and
makes a mean or a sum NaN (Spark's ordering and arithmetic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import utc_date, utc_hour
from stratus.schemas import OBSERVATION_COLUMNS

CITY_KEYS = ["city_name", "country"]
DAILY_KEYS = ["city_name", "country", "date"]


def daily_order() -> list:
    """Date, then city, then country, ascending with nulls first."""
    return [F.col(c).asc_nulls_first() for c in ("date", "city_name", "country")]


def city_summary(distinct_rows: DataFrame) -> DataFrame:
    """Mean, high and low temperature, mean humidity and total rain per city."""
    return distinct_rows.groupBy(*CITY_KEYS).agg(
        F.avg("temperature").alias("avg_temp"),
        F.max("temperature").alias("max_temp"),
        F.min("temperature").alias("min_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.sum("rain").alias("total_rain"),
    )


def with_utc_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date", utc_date(F.col("datetime")))


def daily_summary(distinct_rows: DataFrame) -> DataFrame:
    """High, low and total rain per city and UTC day (unordered).

    The UTC day is used, not the city's local day; a null time forms a
    null-date group.  Late rows count in the day of their reading.
    """
    return with_utc_date(distinct_rows).groupBy(*DAILY_KEYS).agg(
        F.max("temperature").alias("daily_high_temp"),
        F.min("temperature").alias("daily_low_temp"),
        F.sum("rain").alias("daily_total_rain"),
    )


def daily_partials(distinct_rows: DataFrame) -> DataFrame:
    """Per city-day: the daily view's values plus the sums and counts the
    city view needs, so both views come from one pass over the readings."""
    t, h = F.col("temperature"), F.col("humidity")
    return with_utc_date(distinct_rows).groupBy(*DAILY_KEYS).agg(
        F.max(t).alias("daily_high_temp"), F.min(t).alias("daily_low_temp"),
        F.sum("rain").alias("daily_total_rain"),
        F.sum(t).alias("sum_temp"), F.count(t).alias("n_temp"),
        F.sum(h).alias("sum_hum"), F.count(h).alias("n_hum"),
    )


def daily_from_partials(partials: DataFrame) -> DataFrame:
    return partials.select(*DAILY_KEYS, "daily_high_temp", "daily_low_temp", "daily_total_rain")


def city_from_partials(partials: DataFrame) -> DataFrame:
    """The city view rolled up from city-day partials (means from sums and counts)."""
    agg = partials.groupBy(*CITY_KEYS).agg(
        F.sum("sum_temp").alias("_st"), F.sum("n_temp").alias("_nt"),
        F.max("daily_high_temp").alias("max_temp"), F.min("daily_low_temp").alias("min_temp"),
        F.sum("sum_hum").alias("_sh"), F.sum("n_hum").alias("_nh"),
        F.sum("daily_total_rain").alias("total_rain"),
    )
    return agg.select(
        *CITY_KEYS,
        F.when(F.col("_nt") > 0, F.col("_st") / F.col("_nt")).alias("avg_temp"),
        "max_temp", "min_temp",
        F.when(F.col("_nh") > 0, F.col("_sh") / F.col("_nh")).alias("avg_humidity"),
        "total_rain",
    )


def order_daily(daily: DataFrame) -> DataFrame:
    """Date, then city, then country, ascending with nulls first."""
    return daily.orderBy(*daily_order())


def daily_preview(daily: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the ordered daily summary (a top-k, no full sort)."""
    return daily.orderBy(*daily_order()).limit(n)


def any_rows(view: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of a view, as an operator preview shows them."""
    return view.limit(n)


def ordered_history(distinct_rows: DataFrame) -> DataFrame:
    """Distinct readings ordered by city label, then event time (nulls first)."""
    return distinct_rows.orderBy(F.col("city_name").asc_nulls_first(),
                                 F.col("datetime").asc_nulls_first())


def daily_to_city(daily: DataFrame) -> DataFrame:
    """Roll daily rows up to cities; equals the city summary's high, low and rain."""
    return daily.groupBy(*CITY_KEYS).agg(
        F.max("daily_high_temp").alias("max_temp"),
        F.min("daily_low_temp").alias("min_temp"),
        F.sum("daily_total_rain").alias("total_rain"),
    )


def hourly_city_rollup(distinct_rows: DataFrame) -> DataFrame:
    """Readings, mean/high/low temperature and rain per city and UTC hour."""
    return (
        distinct_rows.where(F.col("datetime").isNotNull())
        .withColumn("hour", utc_hour(F.col("datetime")))
        .groupBy("city_name", "country", "hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature").alias("avg_temp"),
            F.max("temperature").alias("max_temp"),
            F.min("temperature").alias("min_temp"),
            F.sum("rain").alias("total_rain"),
        )
    )


def daily_coverage(observations: DataFrame) -> DataFrame:
    """Distinct reading times, hours covered and first/last time per city-day.

    Repeats and revisions do not change distinct times, so no full-row
    de-duplication is needed: the first aggregate collapses each instant
    (map-side first), the second counts instants and ORs a 24-bit hour mask
    instead of a second distinct count.
    """
    instants = (
        observations.where(F.col("city_name").isNotNull() & F.col("datetime").isNotNull())
        .select("city_name", "country", "datetime")
        .distinct()
    )
    hour_of_day = (F.pmod(F.unix_seconds(F.col("datetime")), F.lit(86400)) / 3600).cast("int")
    hour_bit = F.pow(F.lit(2), hour_of_day).cast("int")
    return (
        with_utc_date(instants)
        .groupBy(*DAILY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.bit_count(F.bit_or(hour_bit)).cast("long").alias("hours_covered"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )


def latest_conditions(observations: DataFrame) -> DataFrame:
    """Per city and country, every distinct row at the group's latest time.

    The latest time per group is a small aggregate; a semi-join keeps only
    the rows at that time and only those few rows are de-duplicated, instead
    of the whole archive.  Adaptive execution broadcasts the aggregate when
    its measured size allows and shuffle-joins it otherwise.
    """
    timed = observations.where(F.col("city_name").isNotNull() & F.col("datetime").isNotNull())
    latest = timed.groupBy("city_name", "country").agg(F.max("datetime").alias("latest"))
    cond = [
        timed["city_name"] == latest["city_name"],
        timed["country"].eqNullSafe(latest["country"]),
        timed["datetime"] == latest["latest"],
    ]
    return timed.join(latest, cond, "left_semi").select(*OBSERVATION_COLUMNS).distinct()


def revision_report(distinct_rows: DataFrame) -> DataFrame:
    """Instants of a city archived with two or more differing rows."""
    return (
        distinct_rows.where(F.col("city_name").isNotNull() & F.col("datetime").isNotNull())
        .groupBy("city_name", "country", "datetime")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
        )
        .where(F.col("versions") >= 2)
    )


def top_wet_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` wettest city-days with their rank (a top-k, not a full sort)."""
    order = [F.col("daily_total_rain").desc(), F.col("date").asc_nulls_first(),
             F.col("city_name").asc_nulls_first(), F.col("country").asc_nulls_first()]
    top = (
        daily.where(F.col("city_name").isNotNull() & F.col("date").isNotNull()
                    & F.col("daily_total_rain").isNotNull() & ~F.isnan("daily_total_rain"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "city_name", "country", "date", "daily_high_temp", "daily_low_temp", "daily_total_rain",
    )


def missing_days(observations: DataFrame) -> DataFrame:
    """UTC days strictly between a group's first and last reading with no reading.

    Works on (city, country, day) presence, so its size follows the number
    of city-days, not the number of readings.
    """
    days = (
        with_utc_date(observations.where(F.col("city_name").isNotNull()
                                         & F.col("datetime").isNotNull()))
        .select("city_name", "country", "date")
        .distinct()
    )
    spans = days.groupBy("city_name", "country").agg(
        F.min("date").alias("first"), F.max("date").alias("last"))
    candidates = spans.where(F.datediff("last", "first") >= 2).select(
        "city_name", "country",
        F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("date"),
    )
    cond = [
        candidates["city_name"] == days["city_name"],
        candidates["country"].eqNullSafe(days["country"]),
        candidates["date"] == days["date"],
    ]
    return candidates.join(days, cond, "left_anti")


def local_day_summary(rows: DataFrame) -> DataFrame:
    """High, low and rain per city on the local day written in the time text.

    ``rows`` carries the 14 columns and ``local_date``.
    """
    return (
        rows.select(*OBSERVATION_COLUMNS, "local_date").distinct()
        .groupBy("city_name", "country", "local_date")
        .agg(
            F.max("temperature").alias("daily_high_temp"),
            F.min("temperature").alias("daily_low_temp"),
            F.sum("rain").alias("daily_total_rain"),
        )
    )
