"""Batch reports over the observation archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import approx, models, quality, rainfall, summaries
from stratus.operators import observations as obs_ops
from stratus.session import ensure_utc
from stratus.sources import read_table


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "observations")


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_ops.distinct_observations(_archive(spark, data_dir))


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct 14-column archive row once."""
    return _distinct(spark, data_dir)


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and country over distinct readings: temperature, humidity, rain."""
    return summaries.city_summary(_distinct(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, country and UTC day: high, low and rain, ordered by day."""
    return summaries.order_daily(summaries.daily_summary(_distinct(spark, data_dir)))


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings ordered by city label, then time."""
    return summaries.ordered_history(_distinct(spark, data_dir))


def daily_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty rows of the ordered daily summary."""
    return summaries.daily_preview(summaries.daily_summary(_distinct(spark, data_dir)))


def city_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any twenty rows of the city summary."""
    return summaries.any_rows(summaries.city_summary(_distinct(spark, data_dir)))


def daily_to_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary rolled up to cities (cross-check of the city view)."""
    return summaries.daily_to_city(summaries.daily_summary(_distinct(spark, data_dir)))


def hourly_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, country and UTC hour: readings, temperature and rain."""
    return summaries.hourly_city_rollup(_distinct(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city-day: distinct reading times, hours covered, first and last time."""
    return summaries.daily_coverage(_archive(spark, data_dir))


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and country: the distinct rows at the latest event time."""
    return summaries.latest_conditions(_archive(spark, data_dir))


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants archived with differing values."""
    return summaries.revision_report(_distinct(spark, data_dir))


def top_wet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten wettest city-days."""
    return summaries.top_wet_days(summaries.daily_summary(_distinct(spark, data_dir)))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a reading between a city's first and last reading."""
    return summaries.missing_days(_archive(spark, data_dir))


def duplicate_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: rows, distinct rows and exact repeats."""
    return obs_ops.duplicate_rate_by_city(_archive(spark, data_dir))


def null_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows without a time, told apart as malformed or no_time."""
    return obs_ops.null_time_rows(_archive(spark, data_dir))


def range_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, checked and out-of-range counts per measure."""
    return quality.range_validation(_archive(spark, data_dir))


def approx_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of temperature per city."""
    return approx.city_percentiles(_distinct(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct reading times per city."""
    return approx.distinct_reading_times(_archive(spark, data_dir))


def history_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                   seed: int = 17) -> DataFrame:
    """A Bernoulli sample of the archive."""
    return approx.sample_rows(_archive(spark, data_dir), fraction, seed)


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from their city's usual values or physically impossible."""
    return models.reading_anomalies(_distinct(spark, data_dir))


def temperature_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: one-hour-ahead temperature model error against persistence."""
    return models.temperature_nowcast(_distinct(spark, data_dir))


def wet_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When it rained: each city's continuous wet periods."""
    return rainfall.wet_periods(_distinct(spark, data_dir))


def daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain per city and day in which overlapping readings count once."""
    return rainfall.daily_rainfall(_distinct(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL over the tables (DuckDB dialect).

_COLS = ("city_name, datetime, temperature, humidity, wind_speed, cloud_cover, visibility, "
         "air_pressure, air_pressure_sea_level, air_pressure_ground_level, "
         "apparent_temperature, wind_direction, rain, country")
_DISTINCT = f"(SELECT DISTINCT {_COLS} FROM observations)"
_UTC_DATE = "CAST(timezone('UTC', datetime) AS DATE)"

DISTINCT_OBSERVATIONS_SQL = f"SELECT DISTINCT {_COLS} FROM observations"

CITY_SUMMARY_SQL = f"""
SELECT city_name, country, avg(temperature) AS avg_temp, max(temperature) AS max_temp,
       min(temperature) AS min_temp, avg(humidity) AS avg_humidity, sum(rain) AS total_rain
FROM {_DISTINCT} d GROUP BY city_name, country
"""

DAILY_SUMMARY_SQL = f"""
SELECT city_name, country, {_UTC_DATE} AS date, max(temperature) AS daily_high_temp,
       min(temperature) AS daily_low_temp, sum(rain) AS daily_total_rain
FROM {_DISTINCT} d GROUP BY city_name, country, {_UTC_DATE}
ORDER BY date NULLS FIRST, city_name NULLS FIRST, country NULLS FIRST
"""

ORDERED_HISTORY_SQL = f"SELECT * FROM {_DISTINCT} d ORDER BY city_name NULLS FIRST, datetime NULLS FIRST"

DAILY_PREVIEW_SQL = f"SELECT * FROM ({DAILY_SUMMARY_SQL}) s LIMIT 20"

DAILY_TO_CITY_ROLLUP_SQL = f"""
SELECT city_name, country, max(daily_high_temp) AS max_temp, min(daily_low_temp) AS min_temp,
       sum(daily_total_rain) AS total_rain
FROM ({DAILY_SUMMARY_SQL}) s GROUP BY city_name, country
"""

HOURLY_CITY_ROLLUP_SQL = f"""
SELECT city_name, country, date_trunc('hour', timezone('UTC', datetime)) AS hour,
       count(*) AS readings, avg(temperature) AS avg_temp, max(temperature) AS max_temp,
       min(temperature) AS min_temp, sum(rain) AS total_rain
FROM {_DISTINCT} d WHERE datetime IS NOT NULL
GROUP BY city_name, country, date_trunc('hour', timezone('UTC', datetime))
"""

DAILY_COVERAGE_SQL = f"""
SELECT city_name, country, {_UTC_DATE} AS date, count(DISTINCT datetime) AS readings,
       count(DISTINCT date_trunc('hour', timezone('UTC', datetime))) AS hours_covered,
       min(datetime) AS first_time, max(datetime) AS last_time
FROM observations WHERE city_name IS NOT NULL AND datetime IS NOT NULL
GROUP BY city_name, country, {_UTC_DATE}
"""

LATEST_CONDITIONS_SQL = f"""
SELECT DISTINCT {_COLS} FROM (
  SELECT *, max(datetime) OVER (PARTITION BY city_name, country) AS latest
  FROM observations WHERE city_name IS NOT NULL AND datetime IS NOT NULL) t
WHERE datetime = latest
"""

REVISION_REPORT_SQL = f"""
SELECT city_name, country, datetime, count(*) AS versions, min(temperature) AS min_temp,
       max(temperature) AS max_temp
FROM {_DISTINCT} d WHERE city_name IS NOT NULL AND datetime IS NOT NULL
GROUP BY city_name, country, datetime HAVING count(*) >= 2
"""

TOP_WET_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY daily_total_rain DESC, date, city_name, country NULLS FIRST) AS INTEGER) AS rank,
       city_name, country, date, daily_high_temp, daily_low_temp, daily_total_rain
FROM ({DAILY_SUMMARY_SQL}) s
WHERE city_name IS NOT NULL AND date IS NOT NULL AND daily_total_rain IS NOT NULL
  AND NOT isnan(daily_total_rain)
ORDER BY rank LIMIT 10
"""

MISSING_DAYS_SQL = f"""
WITH days AS (SELECT DISTINCT city_name, country, {_UTC_DATE} AS date FROM observations
              WHERE city_name IS NOT NULL AND datetime IS NOT NULL),
spans AS (SELECT city_name, country, min(date) AS first, max(date) AS last FROM days
          GROUP BY city_name, country),
cand AS (SELECT city_name, country, CAST(d AS DATE) AS date FROM spans,
         generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 DAY) g(d))
SELECT c.city_name, c.country, c.date FROM cand c, spans s
WHERE c.city_name = s.city_name AND c.country IS NOT DISTINCT FROM s.country
  AND c.date > s.first AND c.date < s.last
  AND NOT EXISTS (SELECT 1 FROM days x WHERE x.city_name = c.city_name
                  AND x.country IS NOT DISTINCT FROM c.country AND x.date = c.date)
"""

DUPLICATE_RATE_BY_CITY_SQL = f"""
SELECT city_name, country, sum(copies) AS total_rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows
FROM (SELECT {_COLS}, count(*) AS copies FROM observations GROUP BY ALL) g
GROUP BY city_name, country
"""

NULL_TIME_ROWS_SQL = f"""
SELECT {_COLS}, CASE WHEN coalesce(CAST(city_name AS VARCHAR), CAST(temperature AS VARCHAR),
    CAST(humidity AS VARCHAR), CAST(wind_speed AS VARCHAR), CAST(cloud_cover AS VARCHAR),
    CAST(visibility AS VARCHAR), CAST(air_pressure AS VARCHAR),
    CAST(air_pressure_sea_level AS VARCHAR), CAST(air_pressure_ground_level AS VARCHAR),
    CAST(apparent_temperature AS VARCHAR), CAST(wind_direction AS VARCHAR),
    CAST(rain AS VARCHAR), country) IS NULL THEN 'malformed' ELSE 'no_time' END AS reason
FROM observations WHERE datetime IS NULL
"""


def _range_sql() -> str:
    from stratus.operators.quality import MEASURE_RANGES

    parts = []
    for name, (lo, hi) in MEASURE_RANGES.items():
        parts.append(
            f"SELECT '{name}' AS measure, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
            f"count({name}) AS checked, count(*) FILTER (WHERE {name} IS NOT NULL AND "
            f"(isnan({name}) OR {name} < {lo} OR {name} > {hi})) AS out_of_range FROM observations")
    return "\nUNION ALL\n".join(parts)


RANGE_VALIDATION_REPORT_SQL = _range_sql()

_HOUR = "INTERVAL 1 HOUR"

WET_PERIODS_SQL = f"""
WITH wet AS (SELECT city_name, country, datetime, rain FROM {_DISTINCT} d
             WHERE city_name IS NOT NULL AND datetime IS NOT NULL AND rain > 0 AND NOT isnan(rain)),
gaps AS (SELECT *, coalesce(datetime - {_HOUR} > lag(datetime) OVER w, true) AS opens FROM wet
         WINDOW w AS (PARTITION BY city_name, country ORDER BY datetime)),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY city_name, country ORDER BY datetime) AS period FROM gaps)
SELECT city_name, country, min(datetime) - {_HOUR} AS start_at, max(datetime) AS end_at, count(*) AS readings,
       max(rain) AS peak_rain
FROM numbered GROUP BY city_name, country, period
"""

DAILY_RAINFALL_SQL = f"""
WITH readings AS (SELECT city_name, country, epoch_us(datetime) AS t, avg(rain) AS rain FROM {_DISTINCT} d
                  WHERE city_name IS NOT NULL AND datetime IS NOT NULL AND rain >= 0 AND NOT isnan(rain)
                  GROUP BY city_name, country, datetime),
steps AS (SELECT *, least(3600000000, coalesce(t - lag(t) OVER (PARTITION BY city_name, country ORDER BY t), 3600000000)) AS us
          FROM readings),
parts AS (SELECT city_name, country, rain, day, least(t, (day + 1) * 86400000000) - greatest(t - us, day * 86400000000) AS us
          FROM (SELECT *, unnest([t // 86400000000 - 1, t // 86400000000]) AS day FROM steps) s)
SELECT city_name, country, DATE '1970-01-01' + CAST(day AS INTEGER) AS date, sum(us) / 1e6 AS covered_s,
       sum(rain * us / 3600000000) AS rain_mm
FROM parts WHERE us > 0 GROUP BY city_name, country, day
"""

APPROX_DISTINCT_READINGS_SQL = """
SELECT city_name, country, count(*) AS rows, count(DISTINCT datetime) AS distinct_times
FROM observations WHERE datetime IS NOT NULL GROUP BY city_name, country
"""
