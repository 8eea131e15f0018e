"""Data-quality reports: physical ranges and the location list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Allowed closed ranges of each measure, in physical units (metric).
MEASURE_RANGES = {
    "temperature": (-90.0, 60.0),
    "humidity": (0.0, 100.0),
    "wind_speed": (0.0, 120.0),
    "cloud_cover": (0.0, 100.0),
    "visibility": (0.0, 100000.0),
    "air_pressure": (300.0, 1100.0),
    "air_pressure_sea_level": (300.0, 1100.0),
    "air_pressure_ground_level": (300.0, 1100.0),
    "apparent_temperature": (-90.0, 60.0),
    "wind_direction": (0.0, 360.0),
    "rain": (0.0, 500.0),
}


def range_validation(observations: DataFrame) -> DataFrame:
    """Nulls, checked values and out-of-range values (NaN included) per measure.

    One global aggregate over the archive (partial per task, so it scales
    with the scan), then unpivoted to one row per measure.
    """
    aggs = []
    for name, (lo, hi) in MEASURE_RANGES.items():
        col = F.col(name)
        bad = col.isNotNull() & (F.isnan(col) | (col < lo) | (col > hi))
        aggs += [
            F.count_if(col.isNull()).alias(f"{name}__nulls"),
            F.count(col).alias(f"{name}__checked"),
            F.count_if(bad).alias(f"{name}__out"),
        ]
    wide = observations.agg(*aggs)
    stack_args = ", ".join(
        f"'{name}', `{name}__nulls`, `{name}__checked`, `{name}__out`" for name in MEASURE_RANGES
    )
    return wide.selectExpr(
        f"stack({len(MEASURE_RANGES)}, {stack_args}) as (measure, nulls, checked, out_of_range)"
    )


def location_issues(locations: DataFrame) -> DataFrame:
    """One row per location and issue that applies to it.

    ``missing_coordinates``, ``coordinates_out_of_range``, ``untrimmed_name``
    and ``shared_name`` (another location has exactly the same name).
    """
    shared = (
        locations.groupBy("name").agg(F.count_distinct("location_id").alias("ids"))
        .where(F.col("ids") > 1).select("name", F.lit(True).alias("_shared"))
    )
    flagged = locations.join(shared, "name", "left")
    lat, lon = F.col("lat"), F.col("lon")
    issues = F.array(
        F.when(lat.isNull() | lon.isNull(), F.lit("missing_coordinates")),
        F.when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("coordinates_out_of_range")),
        F.when(F.col("name").rlike("^\\s|\\s$"), F.lit("untrimmed_name")),
        F.when(F.col("_shared"), F.lit("shared_name")),
    )
    return flagged.select(
        "location_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
