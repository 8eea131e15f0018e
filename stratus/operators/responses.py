"""Current-conditions responses: validation, normalisation and encoding.

A poll response is accepted when it has a status from 200 to 399, its body
is a JSON object and each of the sections ``main``, ``wind``, ``clouds``,
``sys`` and ``rain`` is either absent or an object.  The body is parsed once
into ``VARIANT`` values, which keep the difference between a missing key and a
JSON null that the rain default depends on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import (
    epoch_seconds_text,
    json_double,
    json_long,
    json_number,
    json_objects,
    json_string,
    json_text,
    local_iso_text,
    plain_decimal,
    utc_iso_text,
)
from stratus.schemas import MEASURES, OBSERVATION_COLUMNS

SECTIONS = ["main", "wind", "clouds", "sys", "rain"]

# Keys of the payload that are read, and where each measure sits in it.
PAYLOAD = T.StructType([T.StructField(key, T.VariantType()) for key in [*SECTIONS, "visibility", "dt", "timezone"]])
MEASURE_PLACES = {
    "temperature": ("main", "$.temp"),
    "humidity": ("main", "$.humidity"),
    "wind_speed": ("wind", "$.speed"),
    "cloud_cover": ("clouds", "$.all"),
    "visibility": ("visibility", "$"),
    "air_pressure": ("main", "$.pressure"),
    "air_pressure_sea_level": ("main", "$.sea_level"),
    "air_pressure_ground_level": ("main", "$.grnd_level"),
    "apparent_temperature": ("main", "$.feels_like"),
    "wind_direction": ("wind", "$.deg"),
}


def with_payload(responses: DataFrame) -> DataFrame:
    """Add ``_v`` (the body's values, null unless one JSON object) and ``reason`` (null when accepted).

    ``_v`` comes out of a generator, so a body is parsed once whatever is asked of it.
    """
    parsed = F.coalesce(json_objects(F.col("body"), PAYLOAD), F.array(F.lit(None).cast(PAYLOAD)))
    status = F.col("status")
    bad_section = F.lit(False)
    for section in SECTIONS:
        kind = F.schema_of_variant(F.col("_v")[section])
        bad_section = bad_section | F.coalesce(~kind.startswith("OBJECT"), F.lit(False))
    reason = (
        F.when(status.isNull(), F.lit("no_response"))
        .when((status < 200) | (status >= 400), F.lit("http_error"))
        .when(F.col("_v").isNull(), F.lit("not_json_object"))
        .when(bad_section, F.lit("bad_section"))
    )
    return responses.select("*", F.explode(parsed).alias("_v")).withColumn("reason", reason)


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses the producer drops, each with the first reason that applies."""
    return (with_payload(responses).where(F.col("reason").isNotNull())
            .select("response_id", "location_id", "reason"))


def accepted_payloads(responses: DataFrame) -> DataFrame:
    """Accepted responses with their parsed body in ``_v``."""
    return with_payload(responses).where(F.col("reason").isNull())


def _value(key: str, path: str) -> Column:
    return F.variant_get(F.col("_v")[key], path, "variant")


def _dt() -> Column:
    return json_long(F.col("_v")["dt"])


def _tz() -> Column:
    return json_long(F.col("_v")["timezone"])


def _rain() -> Column:
    one_hour = _value("rain", '$["1h"]')
    return F.when(one_hour.isNull(), F.lit(0.0)).otherwise(json_double(one_hour))


def observation_exprs() -> dict[str, Column]:
    """The 14 observation values of an accepted payload row, by column name.

    The time is the instant ``dt`` when both ``dt`` and ``timezone`` are
    present (``dt`` 0 included), else the fetch time.  A missing section or
    key gives null, as does a value of another type; rain is 0.0 when absent
    and null when JSON null.
    """
    dt, tz = _dt(), _tz()
    exprs = {
        "city_name": F.col("city_name"),
        "datetime": F.when(dt.isNotNull() & tz.isNotNull(), F.timestamp_seconds(dt)).otherwise(
            F.col("fetched_at")),
    }
    for m in MEASURES:
        exprs[m] = _rain() if m == "rain" else json_double(_value(*MEASURE_PLACES[m]))
    exprs["country"] = json_text(_value("sys", "$.country"))
    return exprs


def observation_columns() -> list[Column]:
    """The 14 observation columns of an accepted payload row, in archive order."""
    exprs = observation_exprs()
    return [exprs[c].alias(c) for c in OBSERVATION_COLUMNS]


def event_time_text() -> Column:
    """Local ISO-8601 time with offset, or the fetch time in UTC."""
    dt, tz = _dt(), _tz()
    return F.when(dt.isNotNull() & tz.isNotNull(), local_iso_text(dt, tz)).otherwise(
        utc_iso_text(F.col("fetched_at")))


def message_key() -> Column:
    """Epoch seconds of the reading, or the fetch time when missing or 0."""
    dt = _dt()
    return F.when(dt.isNotNull() & (dt != 0), dt.cast("string")).otherwise(
        epoch_seconds_text(F.col("fetched_at")))


def normalize_current(accepted: DataFrame) -> DataFrame:
    """Flatten accepted payloads to ``response_id`` plus the 14 columns."""
    return accepted.select("response_id", *observation_columns())


def observation_json(row_cols: dict[str, Column], datetime_text: Column) -> Column:
    """The message value: one JSON object with the 14 keys in archive order.

    Nulls are written as ``null``; numbers in a spelling that reads back to
    the same double; text escaped by Spark's JSON writer.
    """
    parts = []
    for name in OBSERVATION_COLUMNS:
        if name in ("city_name", "country"):
            val = json_string(row_cols[name])
        elif name == "datetime":
            val = json_string(datetime_text)
        else:
            val = json_number(row_cols[name])
        parts += [F.lit(("{" if not parts else ",") + f'"{name}":'), val]
    return F.concat(*parts, F.lit("}"))


def encode_messages(accepted: DataFrame) -> DataFrame:
    """``response_id``, UTF-8 key bytes and UTF-8 JSON value bytes."""
    value = observation_json(observation_exprs(), event_time_text())
    return accepted.select(
        "response_id",
        message_key().cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def request_address(base: str) -> Column:
    """The request address of a location row; the access key is added by the fetcher."""
    return F.concat(F.lit(base), F.lit("?lat="), plain_decimal(F.col("lat")), F.lit("&lon="),
                    plain_decimal(F.col("lon")), F.lit("&units=metric"))


def request_urls(locations: DataFrame, base: str) -> DataFrame:
    """The request address per location."""
    return locations.select("location_id", request_address(base).alias("url"))
