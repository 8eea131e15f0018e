"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_SECOND = 1_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (null stays null)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def offset_text(offset_s: Column) -> Column:
    """A UTC offset in seconds as ``+HH:MM`` / ``-HH:MM`` (``+00:00`` for 0)."""
    mag = F.abs(offset_s)
    sign = F.when(offset_s < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, F.format_string("%02d:%02d", (mag / 3600).cast("int"),
                                          ((mag % 3600) / 60).cast("int")))


def local_iso_text(epoch_s: Column, offset_s: Column) -> Column:
    """ISO-8601 wall-clock text of ``epoch_s`` shifted by ``offset_s``.

    Example: 1704133800 with 25200 gives ``2024-01-02T01:30:00+07:00``.
    Requires the session zone to be UTC (see ``stratus.session.ensure_utc``).
    """
    wall = F.date_format(F.timestamp_seconds(epoch_s + offset_s), "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(wall, offset_text(offset_s))


def utc_iso_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; the fraction only when non-zero.

    Requires the session zone to be UTC.
    """
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_SECOND))
    frac = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(base, frac, F.lit("+00:00"))


def epoch_seconds_text(ts: Column) -> Column:
    """Epoch seconds of an instant as the shortest text of the nearest double.

    With microsecond instants below 2**33 s (year 2242) the six-digit
    fraction with trailing zeros removed is exactly that text: the spacing of
    doubles there is under half a microsecond.  ``1735932894.093369``,
    ``1735932894.0``.
    """
    micros = F.unix_micros(ts)
    frac = F.pmod(micros, F.lit(_MICROS_PER_SECOND))
    whole = ((micros - frac) / _MICROS_PER_SECOND).cast("long")
    digits = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.concat(whole.cast("string"), F.lit("."),
                    F.when(digits == "", F.lit("0")).otherwise(digits))
