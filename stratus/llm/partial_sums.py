"""Sums over all rows of arrays that every task has added up for itself."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed_arrays(partials: DataFrame, column: str, size: int) -> np.ndarray:
    """The sum of an array column with ``size`` places, place by place.

    Only one value for each place reaches the driver.
    """
    places = partials.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    kind = partials.schema[column].dataType.elementType.typeName()
    out = np.zeros(size, np.int64 if kind == "long" else float)
    for row in places:
        out[row.pos] = row["sum"]
    return out
