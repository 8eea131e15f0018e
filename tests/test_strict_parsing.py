"""Message values that only look like one JSON object, and a live point sink."""

from __future__ import annotations

import pytest

from stratus.operators.messages import malformed_messages, parse_observations
from stratus.operators.responses import accepted_payloads, normalize_current, rejected_responses
from stratus.plans import archive_reports, producer_reports
from stratus.schemas import RESPONSE
from stratus.streaming.jobs import IngestPaths, ingest_handler, summed_counts

SCHEMA = "partition int, offset long, timestamp timestamp, value binary"

# Made-up message values.
NOT_OBJECTS = [b'{"city_name":"x"}{"a":1}', b'{"city_name":"x"}}', b'{"city_name":"x"} junk }', b"{'city_name':'x'}",
               b'{"city_name":"x"},{"a":1}', b'{"city_name":"\xff"}', b"[]", b"5", b"", None, b'{"city_name":']


def messages(spark, values):
    return spark.createDataFrame([(0, i, None, None if v is None else bytearray(v)) for i, v in enumerate(values)], SCHEMA)


def test_values_that_are_not_one_object_give_nulls_and_are_listed(spark):
    df = messages(spark, [*NOT_OBJECTS, b'{"city_name":"x","country":"y"}', b" {} ", b'{"city_name":"x","city_name":"x"}'])
    rows = {r.offset: r for r in parse_observations(df).collect()}
    n = len(NOT_OBJECTS)
    assert len(rows) == n + 3
    assert all(rows[i].city_name is None for i in range(n))
    assert rows[n].city_name == "x" and rows[n].country == "y"
    assert {r.offset for r in malformed_messages(df).collect()} == set(range(n))


@pytest.mark.parametrize("text, known", [('"2025-01-02T03:04:05+07:00"', True), ('"2025-01-02T03:04:05Z"', True), ("1735840020", True),
                                         ('"2025-01-02T03:04:05"', False), ('"2025-01-02"', False), ('"2024"', False), ('"12:30"', False)])
def test_times_need_an_offset(spark, text, known):
    row = parse_observations(messages(spark, [b'{"datetime": %s}' % text.encode()])).first()
    assert (row.datetime is not None) == known


def test_values_of_another_type_null_only_their_field(spark):
    value = b"""{"x": {"datetime": "2024"}, "datetime": "2024-01-02T00:00:00Z", "city_name": 5, "country": "y",
                 "temperature": "NaN", "humidity": "5.5", "rain": NaN, "visibility": 7, "wind_speed": true}"""
    row = parse_observations(messages(spark, [value])).first()
    assert row.datetime is not None and row.country == "y" and row.visibility == 7.0 and row.rain != row.rain
    assert row.city_name is row.temperature is row.humidity is row.wind_speed is None


def test_response_bodies_must_be_one_object(spark):
    # Made-up answers of the service; a repeated key is no fault.
    good = ['{"dt": 5, "dt": 6, "timezone": 0}', ' {"main": {"temp": "5.5"}, "sys": {"country": 3}} ', "{}"]
    bad = ['{"a":1}{"b":2}', '{"dt": 1} x }', "{'dt': 1}", "[{}]", "[]", "", '{"dt": 1', "7"]
    df = spark.createDataFrame([(i, i, "x", None, None, None, 200, body) for i, body in enumerate(good + bad)], RESPONSE)
    assert {r.response_id: r.reason for r in rejected_responses(df).collect()} == {3 + i: "not_json_object" for i in range(len(bad))}
    rows = {r.response_id: r for r in normalize_current(accepted_payloads(df)).collect()}
    assert rows[0].datetime.second == 6 and rows[1].temperature is None and rows[1].country is None and rows[2].rain == 0.0


def test_each_response_body_is_parsed_once(spark, small_dir):
    for job in (producer_reports.encode_messages, producer_reports.normalize_current, producer_reports.rejected_responses):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") + plan.count("jsontostructs") <= 4


def test_each_message_is_parsed_once(spark, small_dir):
    from stratus.plans.topic_reports import observation_points

    plan = observation_points(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") + plan.count("jsontostructs") <= 4


def test_the_checks_on_a_message_share_its_parse(spark, small_dir):
    from stratus.plans.topic_reports import observation_points

    # Spark finds repeated expressions in a projection, not in a generator.
    plan = observation_points(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate " in line]
    assert "from_json" in plan and generators and not any("from_json" in line for line in generators)


def test_ingest_ends_with_a_sink_that_runs_no_query(spark, tmp_path):
    sent = []
    paths = IngestPaths(str(tmp_path))
    handler = ingest_handler(paths, lambda lines, batch_id: lines.foreachPartition(list) or sent.append(batch_id))
    handler(messages(spark, [b'{"city_name":"x","datetime":1735840020,"temperature":1.5}', b"junk"]), 0)
    assert sent == [0]
    assert summed_counts(spark, paths.counts).first().asDict() == {"received": 2, "with_time": 1, "points": 1, "archived": 2}


def test_counts_of_a_stream_that_wrote_nothing_are_zero(spark, tmp_path):
    assert set(summed_counts(spark, f"{tmp_path}/none").first()) == {0}


def test_sample_does_not_depend_on_how_files_are_split(spark, mid_dir):
    samples = []
    for size in ("128m", "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, archive_reports.history_sample(spark, mid_dir).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and samples[0]
