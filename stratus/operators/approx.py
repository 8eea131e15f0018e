"""Approximate statistics and sampling over the archive and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import OBSERVATION_COLUMNS


def city_percentiles(distinct_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of temperature per city.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (built
    map-side, merged after the shuffle) and returns values that occur in
    the data; with ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    temps = distinct_rows.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    return temps.groupBy("city_name", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature", 0.5, accuracy).alias("median_temp"),
        F.percentile_approx("temperature", 0.9, accuracy).alias("p90_temp"),
    )


def distinct_reading_times(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct reading times per city (HyperLogLog++)."""
    return (
        observations.where(F.col("datetime").isNotNull())
        .groupBy("city_name", "country")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("datetime", rsd).alias("distinct_times"),
        )
    )


def frequent_labels(parsed: DataFrame, messages: DataFrame, share: float = 0.05) -> DataFrame:
    """City labels (null included) carrying at least ``share`` of all messages.

    Counting per label is a hash aggregate with map-side combining, so even
    a label holding a third of the topic costs one row per map task in the
    shuffle.  The total is counted on the unparsed ``messages``.  The counts are
    exact, which is within any approximation bound.
    """
    total = messages.select(F.count(F.lit(1))).scalar()
    counts = parsed.groupBy("city_name").agg(F.count(F.lit(1)).alias("messages"))
    return counts.where(F.col("messages") >= F.lit(share) * total)


def sample_rows(observations: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of stored rows: each is kept independently with ``fraction``.

    A row decides by its file and its place in it, so the same files and seed
    give the same sample however the scan is split.  ``observations`` must
    come straight from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return observations.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30))).select(*OBSERVATION_COLUMNS)
