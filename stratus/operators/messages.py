"""Topic messages: decoding, permissive parsing and quarantine of bad values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import is_json_object, json_double, json_instant, json_objects, json_text, utf8_text
from stratus.schemas import FORECAST_MEASURES, OBSERVATION_COLUMNS


def decode_values(messages: DataFrame) -> DataFrame:
    """Value bytes as JSON text, keeping only the message position."""
    return messages.select("partition", "offset", utf8_text("value").alias("json_str"))


def replay_text(messages: DataFrame) -> DataFrame:
    """Key and value of every message as text; nothing dropped or merged."""
    return messages.select(
        "partition", "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
    )


def json_values(messages: DataFrame, names: list[str], keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns and the values of these JSON keys as VARIANTs.

    A missing key gives null, as do all keys of a value that is not one
    complete JSON object.  The object is parsed in a projection of its own,
    where Spark shares the parse among the checks on its result; a generator
    would repeat it for each.  Filters on the fields stay above the generator,
    so each message is parsed once whatever is asked of it.
    """
    kind = T.StructType([T.StructField(name, T.VariantType()) for name in names])
    parsed = messages.select(*keep, json_objects(F.col("value").cast("string"), kind).alias("_object"))
    return parsed.select(*keep, F.inline(F.coalesce("_object", F.array(F.lit(None).cast(kind)))))


def parse_observations(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One 14-column observation row per message, plus the ``keep`` columns.

    Keys match column names exactly, unknown keys are ignored, a missing key
    or JSON null gives null, bare ``NaN`` gives NaN and a value of another
    type (a quoted number, say) nulls that field only.  ``datetime`` takes
    ISO-8601 text with an offset, or an integer of epoch seconds.  Malformed or
    null values give a row of nulls, exactly as the archive stores them.
    """
    read = {"city_name": json_text, "country": json_text, "datetime": json_instant}
    values = json_values(messages, OBSERVATION_COLUMNS, keep)
    return values.select(*keep, *[read.get(c, json_double)(F.col(c)).alias(c) for c in OBSERVATION_COLUMNS])


FORECAST_RECORD = ("partition int, offset long, published_at timestamp, city_name string, datetime timestamp, "
                   + ", ".join(f"{m} double" for m in FORECAST_MEASURES))


def forecast_records(messages: DataFrame) -> DataFrame:
    """The forecast records among the messages: those with the key ``temperature_2m``, even if it is null."""
    values = json_values(messages, ["city_name", "datetime", *FORECAST_MEASURES], ("partition", "offset", "timestamp"))
    return values.where(F.col("temperature_2m").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("published_at"), json_text(F.col("city_name")).alias("city_name"),
        json_instant(F.col("datetime")).alias("datetime"), *[json_double(F.col(m)).alias(m) for m in FORECAST_MEASURES])


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is null or not a JSON object, for inspection."""
    text = utf8_text("value")
    return (
        messages.where(~is_json_object(F.col("value").cast("string")))
        .select("partition", "offset", "timestamp", text.alias("value_text"))
    )


def readable_messages(messages: DataFrame) -> DataFrame:
    """The complement of :func:`malformed_messages`."""
    return messages.where(is_json_object(F.col("value").cast("string")))
