"""Schema-on-read access to the project's Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``.  Reading with the declared
schema skips footer inference and keeps column pruning and filter pushdown
to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A table's path for a stream, whether the table is one file or a folder of files.

    It is a pattern that fits the table's name only: a stream takes a plain
    path to be a folder.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table by name with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an observation archive (a Parquet folder) as its 14 columns.

    Partition columns of the folder layout (``batch_id``, ``date``) are
    dropped, so bookkeeping never takes part in comparisons of rows.
    """
    from stratus.schemas import OBSERVATION, OBSERVATION_COLUMNS

    return spark.read.schema(OBSERVATION).parquet(path).select(*OBSERVATION_COLUMNS)

