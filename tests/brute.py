"""Plain-Python restatements of the message rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq

MEASURES = [
    "temperature", "humidity", "wind_speed", "cloud_cover", "visibility",
    "air_pressure", "air_pressure_sea_level", "air_pressure_ground_level",
    "apparent_temperature", "wind_direction", "rain",
]
COLUMNS = ["city_name", "datetime", *MEASURES, "country"]
EPOCH = dt.datetime(1970, 1, 1)


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def as_object(value: bytes | None):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def _time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return EPOCH + dt.timedelta(seconds=v)
    if isinstance(v, str) and "T" in v and (v.endswith("Z") or v[-6] in "+-"):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return None


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def parse_row(value: bytes | None) -> tuple:
    obj = as_object(value)
    if obj is None:
        return (None,) * 14
    out = []
    for c in COLUMNS:
        v = obj.get(c)
        if c in ("city_name", "country"):
            out.append(v if isinstance(v, str) else None)
        elif c == "datetime":
            out.append(_time(v))
        else:
            out.append(_num(v))
    return tuple(out)


def usable(x) -> bool:
    return x is not None and not math.isnan(x)


def point_of(row: tuple):
    """(time, tags, fields) of a parsed row, or None when it gives no point."""
    t = row[1]
    if t is None:
        return None
    fields = {m: row[2 + i] for i, m in enumerate(MEASURES) if usable(row[2 + i])}
    if not fields:
        return None
    tags = {k: v for k, v in (("city_name", row[0]), ("country", row[13])) if v is not None}
    secs = (t - EPOCH) // dt.timedelta(seconds=1)
    return secs, tags, fields
