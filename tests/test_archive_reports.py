"""Archive reports against SQL over the same tables, on dirty and scaled data."""

from __future__ import annotations

import pytest

from stratus.plans import archive_reports as ar

from .compare import assert_matches_sql, duck_rows, spark_rows

CASES = [
    (ar.distinct_observations, ar.DISTINCT_OBSERVATIONS_SQL, False),
    (ar.city_summary, ar.CITY_SUMMARY_SQL, False),
    (ar.daily_summary, ar.DAILY_SUMMARY_SQL, True),
    (ar.ordered_history, ar.ORDERED_HISTORY_SQL, False),
    (ar.daily_preview, ar.DAILY_PREVIEW_SQL, True),
    (ar.daily_to_city_rollup, ar.DAILY_TO_CITY_ROLLUP_SQL, False),
    (ar.hourly_city_rollup, ar.HOURLY_CITY_ROLLUP_SQL, False),
    (ar.daily_coverage, ar.DAILY_COVERAGE_SQL, False),
    (ar.latest_conditions, ar.LATEST_CONDITIONS_SQL, False),
    (ar.revision_report, ar.REVISION_REPORT_SQL, False),
    (ar.top_wet_days, ar.TOP_WET_DAYS_SQL, True),
    (ar.missing_days, ar.MISSING_DAYS_SQL, False),
    (ar.duplicate_rate_by_city, ar.DUPLICATE_RATE_BY_CITY_SQL, False),
    (ar.null_time_rows, ar.NULL_TIME_ROWS_SQL, False),
    (ar.range_validation_report, ar.RANGE_VALIDATION_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_ordered_history_is_ordered(spark, odd_dir):
    rows = ar.ordered_history(spark, odd_dir).select("city_name", "datetime").collect()
    keys = [((r[0] is not None, r[0] or ""), (r[1] is not None, r[1] or 0)) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], (k[1][0], str(k[1][1]))))


def test_city_preview_rows_come_from_city_summary(spark, odd_dir):
    preview = spark_rows(ar.city_preview(spark, odd_dir))[1]
    full = set(spark_rows(ar.city_summary(spark, odd_dir))[1])
    assert len(preview) == min(20, len(full))
    assert all(r in full for r in preview)


def test_daily_rollup_equals_city_summary(spark, mid_dir):
    rollup = {(r[0], r[1]): r[2:] for r in ar.daily_to_city_rollup(spark, mid_dir).collect()}
    city = {(r[0], r[1]): (r[3], r[4], r[6]) for r in ar.city_summary(spark, mid_dir).collect()}
    assert rollup.keys() == city.keys()
    for k, v in city.items():
        assert str(rollup[k][0]) == str(v[0]) and str(rollup[k][1]) == str(v[1])
        a, b = rollup[k][2], v[2]
        assert (a is None and b is None) or str(a) == str(b) or abs(a - b) < 1e-6


@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_approx_distinct_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, exact = duck_rows(data_dir, ar.APPROX_DISTINCT_READINGS_SQL)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = {(r[0], r[1]): (r[2], r[3]) for r in ar.approx_distinct_readings(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, e) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - e) <= 0.05 * e + 2


@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_percentiles_within_rank_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, rows = duck_rows(data_dir, f"""
        SELECT city_name, country, list(temperature ORDER BY temperature)
        FROM {ar._DISTINCT} d WHERE temperature IS NOT NULL AND NOT isnan(temperature)
        GROUP BY city_name, country""")
    values = {(r[0], r[1]): r[2] for r in rows}
    got = ar.approx_city_percentiles(spark, data_dir).collect()
    assert {(r[0], r[1]) for r in got} == values.keys()
    for r in got:
        temps = values[(r[0], r[1])]
        n = len(temps)
        assert r[2] == n
        for q, v in ((0.5, r[3]), (0.9, r[4])):
            ranks = [i + 1 for i, t in enumerate(temps) if t == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_history_sample_is_bernoulli(spark, mid_dir):
    import math

    total = spark.read.parquet(f"{mid_dir}/observations.parquet").count()
    sample = ar.history_sample(spark, mid_dir, fraction=0.05, seed=7)
    n = sample.count()
    mean = total * 0.05
    assert abs(n - mean) <= 4 * math.sqrt(mean * 0.95) + 1
    again = ar.history_sample(spark, mid_dir, fraction=0.05, seed=7)
    assert sorted(map(str, sample.collect())) == sorted(map(str, again.collect()))


def test_history_sample_keeps_the_hot_city_share(spark, mid_dir):
    from pyspark.sql import functions as F

    archive = spark.read.parquet(f"{mid_dir}/observations.parquet")
    top = archive.groupBy("city_name").count().orderBy(F.desc("count")).first()
    share_in = top["count"] / archive.count()
    sample = ar.history_sample(spark, mid_dir, fraction=0.1, seed=11)
    n = sample.count()
    assert n >= 1000
    share_out = sample.where(F.col("city_name").eqNullSafe(top["city_name"])).count() / n
    assert abs(share_out - share_in) <= 0.05
