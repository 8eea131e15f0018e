"""Forecast jobs against a plain-Python restatement of the block rules."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pytest

from stratus.plans import forecast_reports as fr
from stratus.schemas import FORECAST_MEASURES

from . import brute
from .compare import assert_same_bag, norm, spark_rows


@pytest.fixture(params=["odd_dir", "mid_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def axis(b):
    if b["end_s"] <= b["start_s"]:
        return []
    return list(range(b["start_s"], b["end_s"], b["step_s"]))


def block_reason(b):
    if any(b[m] is None for m in FORECAST_MEASURES):
        return "missing_array"
    n = len(axis(b))
    if any(len(b[m]) != n for m in FORECAST_MEASURES):
        return "length_mismatch"
    return None


def rows_of(blocks):
    for b in blocks:
        if block_reason(b):
            continue
        for k, t in enumerate(axis(b)):
            yield b, brute.EPOCH + dt.timedelta(seconds=t), [b[m][k] for m in FORECAST_MEASURES]


def test_rows_and_rejects(spark, data_dir):
    blocks = brute.load(data_dir, "forecast_blocks")
    expected = [(b["block_id"], b["location_id"], b["city_name"], t, *vals) for b, t, vals in rows_of(blocks)]
    _, actual = spark_rows(fr.forecast_rows(spark, data_dir))
    assert_same_bag(actual, expected)
    rejects = [(b["block_id"], b["location_id"], block_reason(b)) for b in blocks if block_reason(b)]
    _, actual = spark_rows(fr.forecast_block_rejects(spark, data_dir))
    assert_same_bag(actual, rejects)


def test_messages_decode_back(spark, data_dir):
    rows = {(r.block_id, r.datetime): r for r in fr.forecast_rows(spark, data_dir).collect()}
    msgs = fr.forecast_messages(spark, data_dir).collect()
    assert len(msgs) == len(rows)
    for m in msgs:
        r = rows[(m.block_id, m.datetime)]
        assert bytes(m.key).decode() == m.datetime.strftime("%Y-%m-%d %H:%M:%S+00:00")
        obj = json.loads(bytes(m.value).decode())
        assert list(obj) == ["city_name", "datetime", *FORECAST_MEASURES]
        assert obj["city_name"] == r.city_name
        assert obj["datetime"] == m.datetime.strftime("%Y-%m-%dT%H:%M:%S+00:00")
        assert norm(tuple(obj[x] for x in FORECAST_MEASURES)) == norm(tuple(r[x] for x in FORECAST_MEASURES))


def latest(blocks):
    best = {}
    for b, t, vals in rows_of(blocks):
        key = (b["location_id"], t)
        rank = (b["fetched_at"], b["block_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, b, vals)
    return best


def test_latest_per_hour(spark, data_dir):
    best = latest(brute.load(data_dir, "forecast_blocks"))
    expected = [(k[0], k[1], b["block_id"], b["city_name"], b["fetched_at"], *vals)
                for k, (_, b, vals) in best.items()]
    _, actual = spark_rows(fr.latest_forecast_per_hour(spark, data_dir))
    assert_same_bag(actual, expected)


def test_daily_outlook(spark, data_dir):
    groups = defaultdict(list)
    for (loc, t), (_, b, vals) in latest(brute.load(data_dir, "forecast_blocks")).items():
        groups[(loc, t.date())].append((t, b["city_name"], dict(zip(FORECAST_MEASURES, vals))))
    expected = []
    for (loc, d), g in groups.items():
        def vals(m):
            return [x[2][m] for x in g if x[2][m] is not None]
        def mx(v):
            return None if not v else (math.nan if any(math.isnan(x) for x in v) else max(v))
        def mn(v):
            nums = [x for x in v if not math.isnan(x)]
            return None if not v else (min(nums) if nums else math.nan)
        rain = vals("rain")
        expected.append((loc, d, max(g)[1], len(g), mx(vals("temperature_2m")), mn(vals("temperature_2m")),
                         sum(rain) if rain else None, mx(vals("precipitation_probability"))))
    _, actual = spark_rows(fr.forecast_daily_outlook(spark, data_dir))
    assert_same_bag(actual, expected, digits=6)


def test_error_hourly_and_skill(spark, data_dir):
    obs = {tuple(r[c] for c in brute.COLUMNS) for r in brute.load(data_dir, "observations")}
    hourly = defaultdict(list)
    for r in obs:
        if r[1] is None or r[2] is None or math.isnan(r[2]):
            continue
        t = r[1].replace(tzinfo=None)
        hourly[(r[0], t.replace(minute=0, second=0, microsecond=0))].append(r[2])
    expected, skill = [], defaultdict(list)
    for (loc, t), (_, b, vals) in latest(brute.load(data_dir, "forecast_blocks")).items():
        f = vals[0]
        if t.minute or t.second or t.microsecond or f is None or math.isnan(f):
            continue
        seen = hourly.get((b["city_name"], t))
        if not seen:
            continue
        mean = sum(seen) / len(seen)
        expected.append((loc, t, b["city_name"], f, mean, len(seen), f - mean))
        lead = (t - b["fetched_at"].replace(tzinfo=None)).total_seconds() // 86400
        skill[int(lead)].append(f - mean)
    _, actual = spark_rows(fr.forecast_error_hourly(spark, data_dir))
    assert_same_bag(actual, expected, digits=6)
    want = [(k, len(v), sum(abs(x) for x in v) / len(v), sum(v) / len(v)) for k, v in skill.items()]
    _, actual = spark_rows(fr.forecast_skill_by_lead(spark, data_dir))
    assert_same_bag(actual, want, digits=6)


def test_cache_repeats(spark, data_dir):
    blocks = brute.load(data_dir, "forecast_blocks")

    def content(b):
        return (b["location_id"], b["start_s"], b["end_s"], b["step_s"],
                *[None if b[m] is None else tuple("NaN" if x is not None and math.isnan(x) else x
                                                   for x in b[m]) for m in FORECAST_MEASURES])
    expected = []
    for b in blocks:
        prev = [a for a in blocks if content(a) == content(b) and a["fetched_at"] < b["fetched_at"]
                and (b["fetched_at"] - a["fetched_at"]).total_seconds() <= 3600]
        if prev:
            a = max(prev, key=lambda a: (a["fetched_at"], a["block_id"]))
            expected.append((b["block_id"], a["block_id"],
                             int((b["fetched_at"] - a["fetched_at"]).total_seconds() // 1)))
    _, actual = spark_rows(fr.forecast_cache_repeats(spark, data_dir))
    assert_same_bag(actual, expected)


def test_cache_repeats_across_buckets(spark):
    from stratus.operators.forecast import cache_repeats

    # Made-up answers with one content fetched repeatedly over several hours.
    base = dt.datetime(2025, 1, 1, 0, 30)
    arr = [1.0, float("nan"), None]
    rows = [(i, 7, "X", base + dt.timedelta(seconds=s), 0, 3, 1, *([arr] * 12))
            for i, s in enumerate([0, 1800, 3000, 5000, 9000, 9000])]
    schema = ("block_id long, location_id long, city_name string, fetched_at timestamp, start_s long, "
              "end_s long, step_s long, " + ", ".join(f"{m} array<double>" for m in FORECAST_MEASURES))
    got = sorted(tuple(r) for r in cache_repeats(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, 0, 1800), (2, 1, 1200), (3, 2, 2000)]


@pytest.mark.parametrize("job,sql", [
    (fr.forecast_rows, fr.FORECAST_ROWS_SQL),
    (fr.forecast_block_rejects, fr.FORECAST_BLOCK_REJECTS_SQL),
    (fr.latest_forecast_per_hour, fr.LATEST_FORECAST_PER_HOUR_SQL),
    (fr.forecast_daily_outlook, fr.FORECAST_DAILY_OUTLOOK_SQL),
    (fr.forecast_error_hourly, fr.FORECAST_ERROR_HOURLY_SQL),
    (fr.forecast_skill_by_lead, fr.FORECAST_SKILL_BY_LEAD_SQL),
], ids=["rows", "rejects", "latest", "outlook", "error", "skill"])
def test_matches_sql(spark, data_dir, job, sql):
    from .compare import assert_matches_sql

    assert_matches_sql(job(spark, data_dir), data_dir, sql)
