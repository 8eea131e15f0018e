"""Column-expression helpers; all of them stay inside the JVM."""

from stratus.functions.text import (
    is_json_object,
    json_double,
    json_instant,
    json_long,
    json_number,
    json_objects,
    json_string,
    json_text,
    plain_decimal,
    utf8_text,
)
from stratus.functions.timefmt import (
    epoch_seconds_text,
    local_iso_text,
    offset_text,
    utc_date,
    utc_hour,
    utc_iso_text,
)

__all__ = [
    "epoch_seconds_text", "is_json_object", "json_double", "json_instant", "json_long", "json_number",
    "json_objects", "json_string", "json_text", "local_iso_text", "offset_text", "plain_decimal",
    "utc_date", "utc_hour", "utc_iso_text", "utf8_text",
]
