"""Text helpers: UTF-8 decoding, JSON detection, JSON values and JSON/number spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# JSON's insignificant white space: space, tab, line feed, carriage return.
_JSON_WS = "[ \\t\\n\\r]*"


def utf8_text(binary: Column | str) -> Column:
    """Bytes as text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(col.cast("string"))


def json_objects(text: Column, schema: str | StructType) -> Column:
    """``text`` parsed as an array of one struct; null unless one complete JSON object.

    The text is wrapped in brackets, so joined objects, text after an object
    and unbalanced braces don't pass as one.  Single quotes and invalid UTF-8
    are refused; bare ``NaN`` is accepted, as the topic reader accepts it.
    """
    fields = schema if isinstance(schema, str) else schema.simpleString()
    array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{fields}>", {"allowSingleQuotes": "false"})
    object_like = text.rlike("^" + _JSON_WS + "\\{") & F.is_valid_utf8(text)
    return F.when(object_like & (F.size(array) == 1) & array[0].isNotNull(), array)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object (``{}`` included)."""
    return json_objects(text, "struct<_:string>").isNotNull()


# ISO-8601 with an offset; other time text has no instant.
_ISO_TIME = r"^\d{4}-\d\d-\d\dT.*([Zz]|[+-]\d\d(:?\d\d)?)$"


def json_text(value: Column) -> Column:
    """A VARIANT's text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_double(value: Column) -> Column:
    """A VARIANT as a double if it is a JSON number or bare ``NaN``, else null."""
    return F.when(~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "double"))


def json_long(value: Column) -> Column:
    """A VARIANT as a whole number if it is a JSON number, else null."""
    return F.when(~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "bigint"))


def json_instant(value: Column) -> Column:
    """A VARIANT as an instant: ISO-8601 text with an offset, or an integer of epoch seconds."""
    text = json_text(value)
    return (F.when(text.rlike(_ISO_TIME), F.try_to_timestamp(text))
            .when(F.schema_of_variant(value) == "BIGINT", F.timestamp_seconds(F.try_variant_get(value, "$", "bigint"))))


def json_string(col: Column) -> Column:
    """A JSON string literal for ``col`` (``null`` for SQL null)."""
    wrapped = F.to_json(F.array(col))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def json_number(col: Column) -> Column:
    """A JSON number for a double: null, NaN and infinities spelled out bare.

    Finite values use Spark's round-trip spelling (``80.0``, ``1.0E7``), which
    every JSON reader turns back into the same double.
    """
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(F.isnan(col), F.lit("NaN"))
        .when(col == float("inf"), F.lit("Infinity"))
        .when(col == float("-inf"), F.lit("-Infinity"))
        .otherwise(col.cast("string"))
    )


def plain_decimal(col: Column) -> Column:
    """A finite double as a plain decimal (no exponent) that reads back exactly.

    Spark spells large and small doubles with an exponent (``1.0E7``); line
    protocol wants plain digits, so the mantissa's point is shifted by the
    exponent with string functions.
    """
    text = col.cast("string")
    pattern = "^(-?)([0-9])\\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3))
    exp = F.regexp_extract(text, pattern, 4).cast("int")
    n_digits = F.length(digits)
    # exponent >= 0: the point moves right by ``exp`` places.
    whole = F.when(
        n_digits <= exp + 1,
        F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n_digits), F.lit(".0")),
    ).otherwise(
        F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."),
                 digits.substr(exp + 2, n_digits))
    )
    # exponent < 0: leading zeros after the point.
    tiny = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    shifted = F.concat(sign, F.when(exp >= 0, whole).otherwise(tiny))
    return F.when(text.contains("E"), shifted).otherwise(text)
