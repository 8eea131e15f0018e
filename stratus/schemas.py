"""Schemas of the tables, messages and views."""

from pyspark.sql import types as T

# The eleven numeric measures of an observation, in message order.
MEASURES = [
    "temperature", "humidity", "wind_speed", "cloud_cover", "visibility",
    "air_pressure", "air_pressure_sea_level", "air_pressure_ground_level",
    "apparent_temperature", "wind_direction", "rain",
]

# The fourteen archived observation columns, in archive order.
OBSERVATION_COLUMNS = ["city_name", "datetime", *MEASURES, "country"]

OBSERVATION = T.StructType(
    [T.StructField("city_name", T.StringType()), T.StructField("datetime", T.TimestampType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("country", T.StringType())]
)

MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LOCATION = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The twelve hourly forecast variables, in request order.
FORECAST_MEASURES = [
    "temperature_2m", "relative_humidity_2m", "rain", "wind_speed_10m",
    "wind_direction_10m", "visibility", "precipitation_probability",
    "apparent_temperature", "cloud_cover", "cloud_cover_low",
    "cloud_cover_mid", "cloud_cover_high",
]

FORECAST_BLOCK = T.StructType(
    [
        T.StructField("block_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("start_s", T.LongType()),
        T.StructField("end_s", T.LongType()),
        T.StructField("step_s", T.LongType()),
    ]
    + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in FORECAST_MEASURES]
)

# One HTTP attempt of a recorded session with the weather services.
SERVICE_ANSWER = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("tick", T.LongType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    "observations": OBSERVATION,
    "messages": MESSAGE,
    "locations": LOCATION,
    "responses": RESPONSE,
    "forecast_blocks": FORECAST_BLOCK,
    "service_answers": SERVICE_ANSWER,
}

# Default measurement name of time-series points.
DEFAULT_MEASUREMENT = "weather-data"
# Default topic of observation messages.
DEFAULT_TOPIC = "weather-data"
