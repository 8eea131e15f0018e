"""Topic reports against brute-force Python restatements and SQL."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from stratus.plans import topic_reports as tr

from . import brute
from .compare import assert_matches_sql, assert_same_bag, spark_rows

DIRS = ["odd_dir", "mid_dir"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_parse_matches_python(spark, data_dir):
    expected = [(m["partition"], m["offset"], *brute.parse_row(m["value"]))
                for m in brute.load(data_dir, "messages")]
    _, actual = spark_rows(tr.parse_observations(spark, data_dir))
    assert_same_bag(actual, expected)


def test_malformed_matches_python(spark, data_dir):
    expected = [(m["partition"], m["offset"], m["timestamp"].replace(tzinfo=None),
                 None if m["value"] is None else m["value"].decode("utf-8", "replace"))
                for m in brute.load(data_dir, "messages") if brute.as_object(m["value"]) is None]
    _, actual = spark_rows(tr.malformed_messages(spark, data_dir))
    assert_same_bag(actual, expected)


def test_decode_and_replay_match_sql(spark, data_dir):
    assert_matches_sql(tr.decode_messages(spark, data_dir), data_dir, tr.DECODE_MESSAGES_SQL)
    assert_matches_sql(tr.topic_replay(spark, data_dir), data_dir, tr.TOPIC_REPLAY_SQL)


def test_decode_replaces_invalid_bytes(spark):
    # Made-up message bytes, one value with a broken UTF-8 sequence.
    df = spark.createDataFrame([(0, 1, bytearray(b"ok\xffok")), (0, 2, None)],
                               "partition int, offset long, value binary")
    from stratus.operators.messages import decode_values

    rows = {r.offset: r.json_str for r in decode_values(df).collect()}
    assert rows == {1: "ok�ok", 2: None}


def test_batch_counts(spark, data_dir):
    rows = [brute.parse_row(m["value"]) for m in brute.load(data_dir, "messages")]
    expected = (len(rows), sum(r[1] is not None for r in rows),
                sum(brute.point_of(r) is not None for r in rows), len(rows))
    got = tuple(tr.batch_counts(spark, data_dir).first())
    assert got == expected
    assert got[3] == got[0] and got[2] <= got[1] <= got[0]


def test_observation_points(spark, data_dir):
    expected = []
    for m in brute.load(data_dir, "messages"):
        p = brute.point_of(brute.parse_row(m["value"]))
        if p:
            expected.append((m["partition"], m["offset"], "weather-data", p[0], p[1], p[2]))
    _, actual = spark_rows(tr.observation_points(spark, data_dir))
    assert_same_bag(actual, expected)


def test_merged_points(spark, data_dir):
    msgs = sorted(brute.load(data_dir, "messages"),
                  key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
    merged = {}
    counts = Counter()
    for m in msgs:
        p = brute.point_of(brute.parse_row(m["value"]))
        if not p:
            continue
        ident = (p[0], tuple(sorted(p[1].items())))
        merged.setdefault(ident, {}).update(p[2])
        counts[ident] += 1
    expected = [("weather-data", k[0], dict(k[1]), f, counts[k]) for k, f in merged.items()]
    _, actual = spark_rows(tr.merged_points(spark, data_dir))
    assert_same_bag(actual, expected)


def _unescape_split(text: str, sep: str) -> list[str]:
    parts, cur, i = [], "", 0
    while i < len(text):
        ch = text[i]
        if ch == "\\" and i + 1 < len(text):
            cur += text[i + 1]
            i += 2
            continue
        if ch == sep:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    parts.append(cur)
    return parts


def read_line(line: str):
    """Split one line-protocol line back into its point."""
    head, fields, time = _unescape_split(line, " ")
    first, *tags = _unescape_split_keep(head, ",")
    tag_map = dict(_unescape_split(t, "=") for t in tags)
    field_map = {}
    for f in _unescape_split_keep(fields, ","):
        k, v = _unescape_split(f, "=")
        assert re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v), v
        field_map[k] = float(v)
    return _unescape_split(first, "\0")[0], int(time), tag_map, field_map


def _unescape_split_keep(text: str, sep: str) -> list[str]:
    # Split on unescaped ``sep`` but keep escapes for the next level.
    parts, cur, i = [], "", 0
    while i < len(text):
        ch = text[i]
        if ch == "\\" and i + 1 < len(text):
            cur += text[i:i + 2]
            i += 2
            continue
        if ch == sep:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    parts.append(cur)
    return parts


def test_point_lines_read_back(spark, data_dir):
    pts = {(r.partition, r.offset): r for r in tr.observation_points(spark, data_dir).collect()}
    lines = tr.point_lines(spark, data_dir).collect()
    assert len(lines) == len(pts)
    for r in lines:
        p = pts[(r.partition, r.offset)]
        m, t, tags, fields = read_line(r.line)
        assert (m, t, tags, fields) == (p.measurement, p.time, p.tags, p.fields)


def test_late_arrivals(spark, data_dir):
    groups = defaultdict(list)
    for m in brute.load(data_dir, "messages"):
        row = brute.parse_row(m["value"])
        if row[1] is None:
            continue
        delay = (m["timestamp"].replace(tzinfo=None) - row[1]).total_seconds()
        if delay > 3600:
            groups[(row[0], row[13], row[1].date())].append(delay)
    expected = [(k[0], k[1], k[2], len(v), int(max(v) // 1)) for k, v in groups.items()]
    _, actual = spark_rows(tr.late_arrivals(spark, data_dir))
    assert_same_bag(actual, expected)


def _agg(rows, key):
    groups = defaultdict(list)
    for r in set(rows):
        groups[key(r)].append(r)
    return groups


def _max(vals):
    vals = [v for v in vals if v is not None]
    if not vals:
        return None
    return float("nan") if any(v != v for v in vals) else max(vals)


def _min(vals):
    vals = [v for v in vals if v is not None]
    if not vals:
        return None
    nums = [v for v in vals if v == v]
    return min(nums) if nums else float("nan")


def _sum(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) if vals else None


def _norm_nan(row):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in row)


def test_local_day_summary(spark, data_dir):
    rows = []
    for m in brute.load(data_dir, "messages"):
        row = brute.parse_row(m["value"])
        obj = brute.as_object(m["value"])
        raw = obj.get("datetime") if obj else None
        if row[1] is None:
            local = None
        elif isinstance(raw, str):
            local = dt.date.fromisoformat(raw[:10])
        else:
            local = row[1].date()
        rows.append(_norm_nan(row + (local,)))
    expected = []
    for k, g in _agg(rows, lambda r: (r[0], r[13], r[14])).items():
        temps = [float("nan") if r[2] == "NaN" else r[2] for r in g]
        rain = [float("nan") if r[12] == "NaN" else r[12] for r in g]
        expected.append((*k, _max(temps), _min(temps), _sum(rain)))
    _, actual = spark_rows(tr.local_day_summary(spark, data_dir))
    assert_same_bag(actual, expected, digits=6)


def test_combined_city_summary(spark, data_dir):
    archive = [tuple(r[c] if c != "datetime" or r[c] is None else r[c].replace(tzinfo=None)
                     for c in brute.COLUMNS) for r in brute.load(data_dir, "observations")]
    arrived = [brute.parse_row(m["value"]) for m in brute.load(data_dir, "messages")]
    rows = [_norm_nan(r) for r in archive + arrived]
    expected = []
    for k, g in _agg(rows, lambda r: (r[0], r[13])).items():
        def col(i):
            return [float("nan") if r[i] == "NaN" else r[i] for r in g]
        t, h, rain = col(2), col(3), col(12)
        tv = [v for v in t if v is not None]
        hv = [v for v in h if v is not None]
        expected.append((*k, sum(tv) / len(tv) if tv else None, _max(t), _min(t),
                         sum(hv) / len(hv) if hv else None, _sum(rain)))
    _, actual = spark_rows(tr.combined_city_summary(spark, data_dir))
    assert_same_bag(actual, expected, digits=6)


def test_frequent_feeds(spark, data_dir):
    labels = Counter(brute.parse_row(m["value"])[0] for m in brute.load(data_dir, "messages"))
    n = sum(labels.values())
    got = {r.city_name: r.messages for r in tr.frequent_feeds(spark, data_dir).collect()}
    for label, c in labels.items():
        if c >= 0.05 * n:
            assert label in got
        if c < 0.04 * n:
            assert label not in got
    for label, c in got.items():
        assert abs(c - labels[label]) <= 0.01 * n
