"""Recorded answers of the weather services, played back in place of them.

Every row of a recording is one HTTP attempt: the service, the location asked
for, the tick of the schedule and the number of the attempt.  The attempts of a
request travel with its location's row into the task that sends it, so the
polling code, its retries included, runs as it does against a live service.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark import cloudpickle as _cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def with_recorded(locations: DataFrame, answers: DataFrame, service: str) -> DataFrame:
    """Add the attempts recorded for each location (``recorded``, in order).

    ``locations`` may have a ``tick``; without one the first tick is played.
    Locations that were never asked get null.
    """
    if "tick" not in locations.columns:
        locations = locations.withColumn("tick", F.lit(0).cast("long"))
    attempt = F.struct("attempt", "status", "body", F.unix_micros("fetched_at").alias("at"))
    attempts = (answers.where(F.col("service") == service).groupBy("location_id", "tick")
                .agg(F.array_sort(F.collect_list(attempt)).alias("recorded")))
    return locations.join(attempts, ["location_id", "tick"], "left")


class Playback:
    """Gives one request's recorded attempts in turn, and no answer after the last."""

    def __init__(self, attempts: Sequence[dict] | None) -> None:
        self.left = [] if attempts is None else list(attempts)
        self.at: datetime | None = None

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        if not self.left:
            return None, None
        answer = self.left.pop(0)
        self.at = _EPOCH + timedelta(microseconds=int(answer["at"]))
        return answer["status"], answer["body"]


# Playback runs inside Python tasks; see the same line in ``acquire``.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
