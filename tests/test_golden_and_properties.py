"""Hand-checked golden rows and order/repeat invariance of the summaries."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus.operators import observations as obs_ops
from stratus.operators import summaries
from stratus.schemas import OBSERVATION

from .compare import as_bag, assert_same_bag, spark_rows

UTC = dt.timezone.utc


def row(seq, city, country, when, temp, hum, rain):
    return (seq, city, when, temp, hum, None, None, None, None, None, None, None, None, rain, country)


def t(text):
    return dt.datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)


# Made-up readings: a repeat, a revision, a reading whose local and UTC days
# differ, a sum over nulls, a null time and a malformed message.
GOLDEN = [
    row(1, "Hanoi", "VN", t("2024-01-01T10:00:00+07:00"), 20.0, 80.0, 0.0),
    row(2, "Hanoi", "VN", t("2024-01-01T10:00:00+07:00"), 20.0, 80.0, 0.0),
    row(3, "Hanoi", "VN", t("2024-01-01T10:00:00+07:00"), 22.0, None, 0.5),
    row(4, "Hanoi", "VN", t("2024-01-02T01:30:00+07:00"), 15.0, 90.0, 1.5),
    row(5, "Hanoi", "VN", t("2024-01-02T12:00:00+07:00"), 27.0, 70.0, 0.0),
    row(6, "London", "GB", t("2024-01-01T09:00:00+00:00"), -2.0, 95.0, None),
    row(7, "London", "GB", None, 4.0, 85.0, 2.0),
    row(8, None, None, None, None, None, None),
]


def golden(spark):
    schema = "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION.fields)
    return spark.createDataFrame(GOLDEN, schema)


def test_golden_city_and_daily(spark):
    rows = golden(spark)
    distinct = obs_ops.distinct_observations(rows)
    assert distinct.count() == 7
    city = spark_rows(summaries.city_summary(distinct))[1]
    assert_same_bag(city, [(None, None, None, None, None, None, None),
                           ("Hanoi", "VN", 21.0, 27.0, 15.0, 80.0, 2.0),
                           ("London", "GB", 1.0, 4.0, -2.0, 90.0, 2.0)])
    daily = spark_rows(summaries.order_daily(summaries.daily_summary(distinct)))[1]
    assert daily == [
        (None, None, None, None, None, None),
        ("London", "GB", None, 4.0, 4.0, 2.0),
        ("Hanoi", "VN", dt.date(2024, 1, 1), 22.0, 15.0, 2.0),
        ("London", "GB", dt.date(2024, 1, 1), -2.0, -2.0, None),
        ("Hanoi", "VN", dt.date(2024, 1, 2), 27.0, 27.0, 0.0),
    ]


values = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.25, 30.0, float("nan")]))
cities = st.sampled_from([None, "A", "A ", "a", "Łódź"])
times = st.one_of(st.none(), st.integers(0, 4).map(lambda h: dt.datetime(2025, 1, 1) + dt.timedelta(hours=11 * h)))
readings = st.lists(st.tuples(cities, times, values, values, values), min_size=1, max_size=12)


def obs_frame(spark, items):
    full = [(c, w, temp, hum, None, None, None, None, None, None, None, None, rain, "X" if c else None)
            for c, w, temp, hum, rain in items]
    return spark.createDataFrame(full, OBSERVATION)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(items=readings, data=st.data())
def test_summaries_ignore_repeats_and_order(spark, items, data):
    repeated = items + data.draw(st.lists(st.sampled_from(items), max_size=6))
    shuffled = data.draw(st.permutations(repeated))
    base = obs_ops.distinct_observations(obs_frame(spark, items))
    other = obs_ops.distinct_observations(obs_frame(spark, shuffled))
    for view in (summaries.city_summary, summaries.daily_summary):
        assert as_bag(spark_rows(view(base))[1]) == as_bag(spark_rows(view(other))[1])
