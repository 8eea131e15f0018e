"""Jobs that write: views, archive layout, publishers and the point backfill."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.operators import forecast as fc
from stratus.operators import observations as obs_ops
from stratus.operators import responses as resp_ops
from stratus.operators import summaries
from stratus.operators.messages import parse_observations
from stratus.plans import jobs
from stratus.sinks import PointStore, TopicTarget, send_lines
from stratus.sources import read_table
from stratus.sources.tables import table_path

from . import brute
from .compare import as_bag, assert_same_bag, spark_rows


def test_views_replaced_not_appended(spark, odd_dir, tmp_path):
    targets = jobs.ViewTargets(str(tmp_path / "city"), str(tmp_path / "daily"))
    archive = table_path(odd_dir, "observations")
    assert jobs.refresh_summary_views(spark, archive, targets)
    assert jobs.refresh_summary_views(spark, archive, targets)
    distinct = obs_ops.distinct_observations(read_table(spark, odd_dir, "observations"))
    city = spark.read.parquet(targets.city_path)
    assert_same_bag(spark_rows(city)[1], spark_rows(summaries.city_summary(distinct))[1])
    daily = spark.read.parquet(targets.daily_path)
    assert_same_bag(spark_rows(daily)[1], spark_rows(summaries.daily_summary(distinct))[1])


def test_missing_or_empty_archive_leaves_views(spark, tmp_path):
    targets = jobs.ViewTargets(str(tmp_path / "city"), str(tmp_path / "daily"))
    assert not jobs.refresh_summary_views(spark, str(tmp_path / "no_archive"), targets)
    empty = str(tmp_path / "empty_archive")
    spark.createDataFrame([], jobs.OBSERVATION).write.parquet(empty)
    assert not jobs.refresh_summary_views(spark, empty, targets)
    assert not os.path.exists(targets.city_path) and not os.path.exists(targets.daily_path)


def test_date_layout_round_trip(spark, odd_dir, tmp_path):
    out = str(tmp_path / "by_date")
    archive = read_table(spark, odd_dir, "observations")
    jobs.rewrite_by_date(spark, archive, out)
    assert os.path.exists(os.path.join(out, "date=__HIVE_DEFAULT_PARTITION__"))
    back = spark.read.schema(jobs.OBSERVATION).parquet(out).select(*jobs.OBSERVATION_COLUMNS)
    assert_same_bag(spark_rows(back)[1], spark_rows(archive)[1])
    dated = jobs.archive_date_layout(spark, odd_dir)
    bad = dated.where(~F.col("date").eqNullSafe(F.to_date("datetime")))
    assert bad.count() == 0 and dated.count() == archive.count()


def test_publishers_equal_their_operators(spark, odd_dir, tmp_path):
    responses = read_table(spark, odd_dir, "responses")
    target = TopicTarget(path=str(tmp_path / "topic"))
    jobs.publish_current_conditions(responses, target, str(tmp_path / "rejected"))
    jobs.publish_current_conditions(responses, target, str(tmp_path / "rejected"))
    got = spark.read.parquet(target.path).select("response_id", "key", "value")
    want = resp_ops.encode_messages(resp_ops.accepted_payloads(responses))
    assert_same_bag(spark_rows(got)[1], spark_rows(want)[1])
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert_same_bag(spark_rows(rejected)[1], spark_rows(resp_ops.rejected_responses(responses))[1])

    blocks = read_table(spark, odd_dir, "forecast_blocks")
    target = TopicTarget(path=str(tmp_path / "forecast_topic"))
    jobs.publish_forecasts(blocks, target, str(tmp_path / "forecast_rejected"))
    got = spark.read.parquet(target.path).drop("headers")
    want = fc.forecast_message_columns(fc.forecast_rows(blocks))
    assert_same_bag(spark_rows(got)[1], spark_rows(want)[1])
    rejected_ids = {r.block_id for r in spark.read.parquet(str(tmp_path / "forecast_rejected")).collect()}
    assert not rejected_ids & {r.block_id for r in got.select("block_id").collect()}


def test_backfill_merges_by_identity(spark, odd_dir, tmp_path):
    groups = defaultdict(list)
    for r in brute.load(odd_dir, "observations"):
        row = tuple(r[c].replace(tzinfo=None) if c == "datetime" and r[c] else r[c] for c in brute.COLUMNS)
        p = brute.point_of(row)
        if p:
            groups[(p[0], tuple(sorted(p[1].items())))].append(p[2])
    merged = jobs.backfill_store(spark, read_table(spark, odd_dir, "observations"), str(tmp_path / "store"))
    got = {(r.time, tuple(sorted(r.tags.items()))): r.fields for r in merged.collect()}
    assert got.keys() == groups.keys()
    for ident, fields_list in groups.items():
        names = set().union(*fields_list)
        assert set(got[ident]) == names
        for name in names:
            assert got[ident][name] in [f[name] for f in fields_list if name in f]
    lines = spark.read.text(str(tmp_path / "store")).count()
    assert lines == len(groups)


def test_lines_are_sent_in_bounded_requests(spark, tmp_path):
    import json
    import uuid

    folder = str(tmp_path)

    def record(url, headers, body, timeout_s):
        # Stands in for the store's write endpoint: one file per request.
        with open(f"{folder}/{uuid.uuid4().hex}.json", "w") as fh:
            json.dump({"url": url, "auth": headers.get("Authorization"), "lines": body.decode().split("\n")}, fh)
        return 204

    lines = spark.range(0, 2500, numPartitions=3).selectExpr("concat('m v=', id, ' 1') AS line")
    # "t0" is a made-up token for the test.
    store = PointStore("https://store/write", org="o p", token="t0", lines_per_request=400, poster=record)
    accepted = send_lines(lines, store).collect()
    posts = [json.loads(p.read_text()) for p in tmp_path.glob("*.json")]
    assert all(len(p["lines"]) <= 400 and p["auth"] == "Token t0" for p in posts)
    assert {p["url"] for p in posts} == {"https://store/write?org=o+p&bucket=primary&precision=s"}
    assert sorted(line for p in posts for line in p["lines"]) == sorted(f"m v={i} 1" for i in range(2500))
    assert sum(r.n_lines for r in accepted) == 2500 and len(accepted) == len(posts) and {r.lines for r in accepted} == {None}


@pytest.mark.parametrize("answers, attempts", [([204], 1), ([0, 503, 429, 200], 4), ([400, 204], None), ([500] * 9, None)])
def test_a_request_is_sent_until_accepted(answers, attempts):
    left = list(answers)
    store = PointStore("u", backoff_s=0.0, poster=lambda *request: left.pop(0))
    if attempts is None:
        with pytest.raises(RuntimeError):
            store.send(["m v=1 1"])
        assert len(answers) - len(left) == (1 if answers[0] == 400 else 6)
    else:
        assert store.send(["m v=1 1"]) == attempts


def test_gap_repair_appends_each_row_as_often_as_it_is_missing(spark, odd_dir, tmp_path):
    topic = Counter(brute.parse_row(m["value"]) for m in brute.load(odd_dir, "messages"))
    parsed = parse_observations(read_table(spark, odd_dir, "messages"), keep=())
    held = parsed.limit(700).unionByName(parsed.limit(300)).checkpoint()
    repairs = str(tmp_path / "repairs")
    added = spark.read.parquet(jobs.repair_gaps(parsed, held, repairs)).select(*jobs.OBSERVATION_COLUMNS)
    want = as_bag(topic.elements()) - as_bag(spark_rows(held)[1])
    assert_same_bag(spark_rows(added)[1], list(want.elements()))
    assert spark.read.parquet(jobs.repair_gaps(parsed, held, repairs)).count() == 0


def test_rows_that_are_missing_very_often_are_all_added(spark):
    row = spark.createDataFrame([(None,) * 14], jobs.OBSERVATION)
    many = row.crossJoin(spark.range(2503)).drop("id")
    assert obs_ops.missing_rows(many, row, chunk=100).count() == 2502


def test_labels_are_repaired_only_where_one_name_fits(spark, odd_dir):
    # Made-up labels: two names differ in case only, so neither replaces a third spelling.
    names = spark.createDataFrame([("Port Ashby",), ("Port Ashby",), ("OLD Town",), ("Old Town",), (" Pad ",)], "name string")
    labels = ["port ashby", " Port Ashby ", "Port  Ashby", "old town", "Old Town", "pad", None, "Elsewhere"]
    rows = spark.createDataFrame([(label, *[None] * 13) for label in labels * 2], jobs.OBSERVATION)
    once = obs_ops.repair_labels(rows, names)
    want = ["Port Ashby", "Port Ashby", "Port  Ashby", "old town", "Old Town", " Pad ", None, "Elsewhere"]
    assert Counter(r.city_name for r in once.collect()) == Counter(want * 2)
    assert_same_bag(spark_rows(obs_ops.repair_labels(once, names))[1], spark_rows(once)[1])


def test_rebuilt_archive_equals_the_ingested_messages(spark, odd_dir, tmp_path):
    responses = read_table(spark, odd_dir, "responses")
    targets = jobs.ViewTargets(str(tmp_path / "city"), str(tmp_path / "daily"))
    for _ in range(2):
        jobs.rebuild_archive(responses, str(tmp_path / "archive"), targets, str(tmp_path / "rejected"))
    messages = resp_ops.encode_messages(resp_ops.accepted_payloads(responses))
    archive = spark.read.parquet(str(tmp_path / "archive"))
    assert_same_bag(spark_rows(archive)[1], spark_rows(parse_observations(messages, keep=()))[1])
    daily = summaries.daily_summary(obs_ops.distinct_observations(archive))
    assert_same_bag(spark_rows(jobs.rebuild_from_responses(spark, odd_dir))[1], spark_rows(daily)[1])
