"""Batch jobs over hourly forecast blocks, alone and against observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import forecast as fc
from stratus.operators import observations as obs_ops
from stratus.session import ensure_utc, run_folder
from stratus.sinks import write_view
from stratus.sources import read_table


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "forecast_blocks")


def forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid blocks unnested to one row per forecast hour."""
    return fc.forecast_rows(_blocks(spark, data_dir))


def forecast_block_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks rejected whole, with their reason."""
    return fc.block_rejects(_blocks(spark, data_dir))


def forecast_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast row as the keyed JSON message that is published."""
    return fc.forecast_message_columns(fc.forecast_rows(_blocks(spark, data_dir)))


def forecast_cache_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers repeating an earlier same-content answer within an hour."""
    return fc.cache_repeats(_blocks(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.latest_per_hour(fc.forecast_rows(_blocks(spark, data_dir), extra=("fetched_at",)))


def latest_forecast_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each location and forecast time, the most recently fetched value."""
    return _latest(spark, data_dir)


def forecast_daily_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and UTC day: forecast high, low, rain and rain probability."""
    return fc.daily_outlook(_latest(spark, data_dir))


def _errors(spark: SparkSession, data_dir: str) -> DataFrame:
    observed = fc.observed_hourly(
        obs_ops.distinct_observations(read_table(spark, data_dir, "observations")))
    return fc.hourly_errors(_latest(spark, data_dir), observed)


def forecast_error_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest forecast temperature against the observed hourly mean."""
    return _errors(spark, data_dir).drop("fetched_at")


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error and bias by forecast lead day."""
    return fc.skill_by_lead(_errors(spark, data_dir))


def calibrated_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the coming hours' temperatures, corrected by each location's past error."""
    blocks = _blocks(spark, data_dir)
    now = blocks.select(F.max("fetched_at")).scalar()
    outlook = fc.calibrated_outlook(_latest(spark, data_dir), _errors(spark, data_dir), now)
    path = f"{run_folder(spark, 'outlook')}/calibrated"
    write_view(outlook, path)
    return spark.read.schema(outlook.schema).parquet(path)


def rain_forecast_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rain probabilities against how often it rained."""
    rows = fc.forecast_rows(_blocks(spark, data_dir), extra=("fetched_at",))
    return fc.rain_reliability(rows, obs_ops.distinct_observations(read_table(spark, data_dir, "observations")))


# ---------------------------------------------------------------------------
# SQL over the tables (DuckDB dialect).

_MEASURES = ["temperature_2m", "relative_humidity_2m", "rain", "wind_speed_10m", "wind_direction_10m",
             "visibility", "precipitation_probability", "apparent_temperature", "cloud_cover",
             "cloud_cover_low", "cloud_cover_mid", "cloud_cover_high"]

_AXIS = """
  SELECT *, CASE WHEN end_s <= start_s THEN 0
                 WHEN step_s > 0 THEN CAST(ceil(CAST(end_s - start_s AS DOUBLE) / step_s) AS BIGINT)
            END AS n
  FROM forecast_blocks
"""

_MISSING = " OR ".join(f"{m} IS NULL" for m in _MEASURES)
_MISMATCH = " OR ".join(f"n IS NULL OR len({m}) <> n" for m in _MEASURES)

FORECAST_BLOCK_REJECTS_SQL = f"""
SELECT block_id, location_id,
       CASE WHEN {_MISSING} THEN 'missing_array' ELSE 'length_mismatch' END AS reason
FROM ({_AXIS}) b
WHERE ({_MISSING}) OR ({_MISMATCH})
"""

_ROWS = f"""
SELECT block_id, location_id, city_name, fetched_at, to_timestamp(start_s + k * step_s) AS datetime,
       {", ".join(f"{m}[k + 1] AS {m}" for m in _MEASURES)}
FROM (SELECT * FROM ({_AXIS}) b WHERE NOT ({_MISSING}) AND NOT ({_MISMATCH})) v,
     range(v.n) AS t(k)
"""

FORECAST_ROWS_SQL = f"""
SELECT block_id, location_id, city_name, datetime, {", ".join(_MEASURES)} FROM ({_ROWS}) r
"""

LATEST_FORECAST_PER_HOUR_SQL = f"""
SELECT location_id, datetime, block_id, city_name, fetched_at, {", ".join(_MEASURES)}
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, datetime
                                   ORDER BY fetched_at DESC, block_id DESC) AS rn
      FROM ({_ROWS}) r) x
WHERE rn = 1
"""

FORECAST_DAILY_OUTLOOK_SQL = f"""
SELECT location_id, CAST(timezone('UTC', datetime) AS DATE) AS date, arg_max(city_name, datetime) AS city_name,
       count(*) AS steps, max(temperature_2m) AS high_temp, min(temperature_2m) AS low_temp,
       sum(rain) AS total_rain, max(precipitation_probability) AS max_precip_prob
FROM ({LATEST_FORECAST_PER_HOUR_SQL}) l
GROUP BY location_id, CAST(timezone('UTC', datetime) AS DATE)
"""

_ERRORS = f"""
WITH obs AS (
  SELECT city_name, date_trunc('hour', timezone('UTC', datetime)) AS hour,
         avg(temperature) AS observed_temp, count(*) AS readings
  FROM (SELECT DISTINCT * FROM (SELECT city_name, datetime, temperature, humidity, wind_speed,
          cloud_cover, visibility, air_pressure, air_pressure_sea_level, air_pressure_ground_level,
          apparent_temperature, wind_direction, rain, country FROM observations) o) d
  WHERE datetime IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
  GROUP BY city_name, date_trunc('hour', timezone('UTC', datetime))),
fc AS (
  SELECT location_id, timezone('UTC', datetime) AS hour, city_name, fetched_at,
         temperature_2m AS forecast_temp
  FROM ({LATEST_FORECAST_PER_HOUR_SQL}) l
  WHERE epoch_us(datetime) % 3600000000 = 0 AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m))
SELECT fc.location_id, fc.hour, fc.city_name, fc.forecast_temp, obs.observed_temp, obs.readings,
       fc.forecast_temp - obs.observed_temp AS error, fc.fetched_at
FROM fc JOIN obs ON fc.city_name = obs.city_name AND fc.hour = obs.hour
"""

FORECAST_ERROR_HOURLY_SQL = f"""
SELECT location_id, hour, city_name, forecast_temp, observed_temp, readings, error FROM ({_ERRORS}) e
"""

FORECAST_SKILL_BY_LEAD_SQL = f"""
SELECT CAST(floor((epoch(hour) - epoch(timezone('UTC', fetched_at))) / 86400) AS BIGINT) AS lead_day,
       count(*) AS pairs, avg(abs(error)) AS mean_abs_error, avg(error) AS bias
FROM ({_ERRORS}) e GROUP BY 1
"""

CALIBRATED_OUTLOOK_SQL = f"""
WITH clock AS (SELECT max(fetched_at) AS now FROM forecast_blocks),
past AS (SELECT location_id, count(*) AS pairs, median(error) AS bias
         FROM ({_ERRORS}) e, clock WHERE hour + INTERVAL 1 HOUR <= timezone('UTC', now) GROUP BY location_id)
SELECT l.location_id, datetime, city_name, fetched_at, temperature_2m AS forecast_temp, coalesce(pairs, 0) AS pairs,
       coalesce(bias, 0.0) AS bias, temperature_2m - coalesce(bias, 0.0) AS corrected_temp
FROM ({LATEST_FORECAST_PER_HOUR_SQL}) l LEFT JOIN past ON l.location_id = past.location_id, clock
WHERE datetime > now
"""

RAIN_FORECAST_RELIABILITY_SQL = f"""
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC, block_id DESC) AS rn
                FROM ({_ROWS}) r WHERE epoch_us(datetime) % 3600000000 = 0 AND datetime > fetched_at),
hours AS (SELECT location_id, datetime, any_value(precipitation_probability) AS chance, max(o.rain) > 0 AS wet
          FROM (SELECT * EXCLUDE (rain) FROM ranked WHERE rn = 1) f JOIN (SELECT city_name AS city, datetime AS seen, rain FROM observations) o
            ON city_name = city AND seen >= datetime AND seen < datetime + INTERVAL 1 HOUR
          WHERE NOT isnan(precipitation_probability) AND NOT isnan(o.rain)
          GROUP BY location_id, datetime)
SELECT CAST(floor(chance / 10) * 10 AS BIGINT) AS band, count(*) AS hours, avg(chance) AS mean_probability,
       100.0 * count(*) FILTER (WHERE wet) / count(*) AS wet_percent
FROM hours GROUP BY 1
"""
