"""Wet periods, daily rainfall and corrected forecasts against plain versions."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from stratus.operators import forecast as fc
from stratus.operators import observations as obs_ops
from stratus.operators import rainfall
from stratus.plans import archive_reports as ar
from stratus.plans import forecast_reports as fr
from stratus.plans import jobs
from stratus.plans import producer_reports as pr
from stratus.schemas import OBSERVATION_COLUMNS
from stratus.sources import read_table

from .brute import load, usable
from .compare import assert_matches_sql, assert_same_bag, spark_rows

HOUR = dt.timedelta(hours=1)


def readings(data_dir: str) -> dict[tuple, list[tuple]]:
    """Distinct readings with usable rain, by city and country: (time, rain), in order."""
    rows = {tuple("nan" if x != x else x for x in (r[c] for c in OBSERVATION_COLUMNS)) for r in load(data_dir, "observations")}
    out = defaultdict(list)
    for row in rows:
        city, time, rain, country = row[0], row[1], row[12], row[13]
        if city is not None and time is not None and rain not in (None, "nan"):
            out[city, country].append((time.replace(tzinfo=None), rain))
    return {key: sorted(own) for key, own in out.items()}


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_wet_periods_equal_a_sweep(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    want = []
    for key, own in readings(data_dir).items():
        periods = []
        for time, rain in own:
            if rain > 0:
                if periods and time - HOUR <= periods[-1][1]:
                    start, _, n, peak = periods.pop()
                    periods.append((start, time, n + 1, max(peak, rain)))
                else:
                    periods.append((time - HOUR, time, 1, rain))
        want += [(*key, *period) for period in periods]
    assert_same_bag(spark_rows(ar.wet_periods(spark, data_dir))[1], want)


def test_rain_over_midnight_is_one_period(spark):
    midnight = dt.datetime(2025, 1, 2)
    # Made-up readings of one city: 23:10, 00:05 and, after a pause of exactly an hour, 01:05.
    times = [midnight - dt.timedelta(minutes=50), midnight + dt.timedelta(minutes=5), midnight + dt.timedelta(minutes=65)]
    rows = spark.createDataFrame([("A", None, t, 1.5) for t in times], "city_name string, country string, datetime timestamp, rain double")
    period = rainfall.wet_periods(rows).collect()
    assert [(r.start_at, r.end_at, r.readings) for r in period] == [(times[0] - HOUR, times[2], 3)]
    days = {r.date.day: (r.covered_s, r.rain_mm) for r in rainfall.daily_rainfall(rows).collect()}
    assert days == {1: (pytest.approx(3600 + 3000), pytest.approx(1.5 * 6600 / 3600)), 2: (pytest.approx(3900), pytest.approx(1.5 * 3900 / 3600))}


def test_daily_rainfall_equals_a_plain_sum(spark, odd_dir):
    want = defaultdict(lambda: [0.0, 0.0])
    for key, own in readings(odd_dir).items():
        at = defaultdict(list)
        for time, rain in own:
            if rain >= 0:
                at[time].append(rain)
        last = None
        for time in sorted(at):
            start = time - HOUR if last is None else max(last, time - HOUR)
            midnight = dt.datetime.combine(time.date(), dt.time())
            for a, b in ((start, min(time, midnight)), (max(start, midnight), time)):
                if a < b:
                    cell = want[(*key, a.date())]
                    cell[0] += (b - a).total_seconds()
                    cell[1] += statistics.fmean(at[time]) * (b - a).total_seconds() / 3600
            last = time
    assert_same_bag(spark_rows(ar.daily_rainfall(spark, odd_dir))[1], [(*key, *cell) for key, cell in want.items()], digits=7)


def test_outlook_is_corrected_by_past_errors_only(spark, mid_dir):
    now = max(b["fetched_at"] for b in load(mid_dir, "forecast_blocks")).replace(tzinfo=None)
    errors = defaultdict(list)
    for r in fr.forecast_error_hourly(spark, mid_dir).collect():
        if r.hour + HOUR <= now:
            errors[r.location_id].append(r.error)
    want = []
    for r in fr.latest_forecast_per_hour(spark, mid_dir).collect():
        if r.datetime > now:
            bias = statistics.median(errors[r.location_id]) if errors[r.location_id] else 0.0
            temp = r.temperature_2m
            want.append((r.location_id, r.datetime, r.city_name, r.fetched_at, temp, len(errors[r.location_id]), bias,
                         None if temp is None else temp - bias))
    assert want
    assert_same_bag(spark_rows(fr.calibrated_outlook(spark, mid_dir))[1], want)


def test_rain_reliability_equals_a_plain_count(spark, mid_dir):
    wet = defaultdict(list)
    for row in obs_ops.distinct_observations(read_table(spark, mid_dir, "observations")).collect():
        if row.city_name is not None and row.datetime is not None and usable(row.rain):
            wet[row.city_name, row.datetime.replace(minute=0, second=0, microsecond=0)].append(row.rain > 0)
    last = {}
    for r in fc.forecast_rows(read_table(spark, mid_dir, "forecast_blocks"), extra=("fetched_at",)).collect():
        if r.datetime > r.fetched_at and r.datetime.minute == r.datetime.second == r.datetime.microsecond == 0:
            key = (r.location_id, r.datetime)
            last[key] = max(last.get(key, (r.fetched_at, -1)), (r.fetched_at, r.block_id, r.precipitation_probability, r.city_name),
                            key=lambda x: x[:2])
    bands = defaultdict(list)
    for (_, hour), (_, _, chance, city) in last.items():
        if usable(chance) and (city, hour) in wet:
            bands[int(chance // 10 * 10)].append((chance, any(wet[city, hour])))
    want = [(band, len(own), statistics.fmean(c for c, _ in own), 100 * sum(w for _, w in own) / len(own)) for band, own in bands.items()]
    assert_same_bag(spark_rows(fr.rain_forecast_reliability(spark, mid_dir))[1], want)


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
@pytest.mark.parametrize("job,sql", [
    (pr.request_retry_report, pr.REQUEST_RETRY_REPORT_SQL),
    (ar.wet_periods, ar.WET_PERIODS_SQL),
    (ar.daily_rainfall, ar.DAILY_RAINFALL_SQL),
    (fr.calibrated_outlook, fr.CALIBRATED_OUTLOOK_SQL),
    (fr.rain_forecast_reliability, fr.RAIN_FORECAST_RELIABILITY_SQL),
    (jobs.archive_label_repair, jobs.ARCHIVE_LABEL_REPAIR_SQL),
], ids=["retries", "wet periods", "daily rainfall", "outlook", "reliability", "labels"])
def test_matches_sql(spark, folder, job, sql, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
