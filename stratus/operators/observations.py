"""Archive-level operators: exact de-duplication and repeat statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import OBSERVATION_COLUMNS


def distinct_observations(observations: DataFrame) -> DataFrame:
    """Each distinct 14-column row once.

    Rows are equal when every column is equal, null equal to null and NaN
    to NaN (Spark normalises NaN in grouping keys).  Revisions of a reading
    differ in some value and are kept.  The hash aggregate removes repeats
    map-side first, so a row repeated a million times crosses the shuffle
    once per map task, not a million times.
    """
    return observations.select(*OBSERVATION_COLUMNS).distinct()


def duplicate_rate_by_city(observations: DataFrame) -> DataFrame:
    """Per city and country: rows, distinct rows and exact repeats."""
    per_row = (
        observations.select(*OBSERVATION_COLUMNS)
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_row.groupBy("city_name", "country")
        .agg(F.sum("copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))
    )


def null_time_rows(observations: DataFrame) -> DataFrame:
    """Archive rows without an event time, each with a reason.

    ``malformed``: all 14 columns null (an unreadable message);
    ``no_time``: only the time is missing.
    """
    others = [c for c in OBSERVATION_COLUMNS if c != "datetime"]
    all_null = F.coalesce(*[F.col(c).cast("string") for c in others]).isNull()
    return (
        observations.where(F.col("datetime").isNull())
        .select(*OBSERVATION_COLUMNS,
                F.when(all_null, F.lit("malformed")).otherwise(F.lit("no_time")).alias("reason"))
    )


def missing_rows(expected: DataFrame, archive: DataFrame, chunk: int = 100_000) -> DataFrame:
    """The rows of ``expected`` that ``archive`` lacks, each as often as it is missing.

    Rows are equal when all 14 columns are, null equal to null and NaN to NaN.
    One grouping over both sides counts each distinct row, which combines
    map-side.  A row that is missing very often is dealt out in chunks, so no
    task writes all its copies.
    """
    both = (expected.select(*OBSERVATION_COLUMNS, F.lit(1).alias("n"))
            .union(archive.select(*OBSERVATION_COLUMNS, F.lit(-1).alias("n"))))
    lacking = both.groupBy(*OBSERVATION_COLUMNS).agg(F.sum("n").alias("n")).where("n > 0")
    chunks = lacking.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(chunk).cast("long"))))
    copies = F.explode(F.array_repeat(F.lit(0), F.least(F.lit(chunk), F.col("n") - F.col("from")).cast("int")))
    return chunks.hint("rebalance").select(*OBSERVATION_COLUMNS, copies.alias("_")).drop("_")


def label_repairs(observations: DataFrame, names: DataFrame) -> DataFrame:
    """``city_name`` and ``listed`` for every label that one listed name replaces.

    A label matches a name when both are equal without spaces at the ends and in
    lower case.  Listed labels stay, as do those that match several names.
    """
    key = lambda c: F.lower(F.trim(F.col(c)))
    listed = names.select(F.col("name").alias("listed")).distinct()
    only = (listed.groupBy(key("listed").alias("key")).agg(F.count(F.lit(1)).alias("n"), F.first("listed").alias("listed"))
            .where("n = 1"))
    labels = observations.select("city_name").distinct().join(listed, F.col("city_name") == F.col("listed"), "left_anti")
    return labels.join(only, key("city_name") == F.col("key")).select("city_name", "listed")


def repair_labels(observations: DataFrame, names: DataFrame) -> DataFrame:
    """Every row with its label replaced where :func:`label_repairs` has another."""
    repaired = observations.join(label_repairs(observations, names), "city_name", "left")
    return repaired.withColumn("city_name", F.coalesce("listed", "city_name")).select(*OBSERVATION_COLUMNS)
