"""Event and insight decoding follows the strict object-mapper rules."""

from pyspark.sql import functions as F

from conftest import log_frame

from touchline.streaming import jobs
from touchline.operators import decode, encode

# The event texts below are made up for the test.
CASES = [
    # (value, reason, null_event)
    (None, None, True),
    ("null", None, True),
    ("{}", None, False),
    ('{"type": {"id": 2, "name": "SHOT"}, "extra": 1}', None, False),
    ('{"period": "2"}', None, False),
    ("{oops", "malformed", False),
    ("", "malformed", False),
    ("[1]", "malformed", False),
    ('{"period": "x"}', "wrong_shape", False),
    ('{"subtypes": {"name": "GOAL"}}', "wrong_shape", False),
    ('{"team": {"id": "T", "colour": "red"}}', "unknown_field", False),
    ('{"team": "Team A"}', "wrong_shape", False),
    ('{"team": {"id": "T", "name": {"x": 1}}}', "wrong_shape", False),
    ('{"subtypes": [null, {"id": 1, "name": "GOAL"}]}', None, False),
    ('{"subtypes": [{"id": 1, "name": "GOAL", "extra": 2}]}', "unknown_field", False),
    ('{"subtypes": [5]}', "wrong_shape", False),
    ('{"start": {"frame": "12", "x": "0.5"}}', None, False),
    ('{"start": {"frame": "1.5"}}', "wrong_shape", False),
    ('{"index": true}', "wrong_shape", False),
    ('{"index": 1.7}', None, False),
]


def test_reasons(spark):
    log = log_frame(spark, [("k", v, 0, i) for i, (v, _, _) in enumerate(CASES)])
    got = {r.offset: (r.reject_reason, r.null_event) for r in decode.with_event_decoding(log).collect()}
    for i, (value, reason, null_event) in enumerate(CASES):
        assert got[i] == (reason, null_event), value


def test_coercions(spark):
    log = log_frame(spark, [
        ("k", '{"type": {"id": 2, "name": "SHOT"}, "extra": 1}', 0, 0),
        ("k", '{"period": "2", "start": {"frame": "12", "x": "0.5"}}', 0, 1),
        ("k", "{}", 0, 2),
        ("k", "null", 0, 3),
        ("k", '{"index": 1.7, "subtypes": [null, {"id": 1, "name": "GOAL"}]}', 0, 4),
    ])
    rows = {r.offset: r for r in decode.decode_events(log).collect()}
    assert rows[0].type.id == "2" and rows[0].type.name == "SHOT"
    assert rows[1].period == 2 and rows[1].start.frame == 12 and rows[1].start.x == 0.5
    assert rows[2]["index"] == 0 and rows[2].period == 0 and rows[2].team is None
    assert rows[3]["index"] is None and rows[3].type is None
    assert rows[4]["index"] == 1 and rows[4].subtypes[0] is None and rows[4].subtypes[1].name == "GOAL"


def test_rejected_listed_with_reason(spark):
    log = log_frame(spark, [("k", v, 0, i) for i, (v, _, _) in enumerate(CASES)])
    got = {r.offset: r.reason for r in decode.rejected_events(log).collect()}
    want = {i: reason for i, (_, reason, _) in enumerate(CASES) if reason}
    assert got == want


def test_fail_mode_stops(spark):
    import pytest
    log = log_frame(spark, [("k", "{oops", 0, 0)])
    with pytest.raises(Exception):
        decode.decode_events(log, on_error="fail").collect()


def test_encode_round_trip(spark):
    values = [v for v, reason, _ in CASES if reason is None]
    log = log_frame(spark, [("k", v, 0, i) for i, v in enumerate(values)])
    first = decode.decode_events(log)
    again = decode.decode_events(encode.encode_events(first).withColumn("timestamp", F.lit(None).cast("timestamp")))
    assert sorted(map(tuple, first.drop("timestamp").collect())) == sorted(map(tuple, again.drop("timestamp").collect()))
    nulls = [r for r in encode.encode_events(first).collect() if r.value is None]
    assert len(nulls) == 2


INSIGHTS = [
    ('{"matchId": "G", "team": "Team B", "insight": "x", "tempoRegulamentar": "[08:45]"}', None),
    ('{"matchId": "G"}', None),
    ('{"matchId": "G", "team": {"name": "Team B"}}', "wrong_shape"),
    ('{"matchId": "G", "team": 5}', "wrong_shape"),
    ('{"matchId": "G", "detector": "v2"}', "unknown_field"),
    ('{"matchId"', "malformed"),
    ("", "malformed"),
]


def test_insight_decoding(spark):
    log = log_frame(spark, [("k", v, 0, i) for i, (v, _) in enumerate(INSIGHTS)] + [("k", None, 0, 98), ("k", "null", 0, 99)])
    rejected = {r.offset: r.reason for r in decode.rejected_insights(log).collect()}
    assert rejected == {i: reason for i, (_, reason) in enumerate(INSIGHTS) if reason}
    accepted = {r.offset: r for r in decode.decode_insights(log).collect()}
    assert set(accepted) == {0, 1}
    assert accepted[1].team is None and accepted[0].match_clock == "[08:45]"
    enc = encode.encode_insights(decode.decode_insights(log))
    back = decode.decode_insights(enc.selectExpr("key", "value", "0 as partition", "offset", "null as timestamp")
                                  .selectExpr("key", "value", "partition", "offset", "cast(timestamp as timestamp) timestamp"))
    def fields(rows):
        return sorted(tuple("" if v is None else v for v in (r.match_id, r.team, r.insight, r.match_clock))
                      for r in rows)
    assert fields(back.collect()) == fields(accepted.values())


def test_a_value_is_exactly_one_object(spark):
    values = ['{"period": 1} junk', '{"period": 1}{}', '{"period": 1},{}', "null x", '\n {"period": 1}\n']
    log = log_frame(spark, [("k", v, 0, i) for i, v in enumerate(values)])
    assert {r.offset: r.reason for r in decode.rejected_events(log).collect()} == dict.fromkeys(range(4), "malformed")
    assert [(r.offset, r.period) for r in decode.decode_events(log).collect()] == [(4, 1)]
    insights = log_frame(spark, [("k", v, 0, i) for i, v in enumerate(['{"team": "A"} x', '\t{"team": "A"}'])])
    assert [r.offset for r in decode.rejected_insights(insights).collect()] == [0]


def test_insight_offsets_differ_between_all_partitions(spark):
    records = spark.createDataFrame([("G", "{}", p, o) for p in (0, 1, 1024, 5000) for o in (0, 1, 2, 1024)],
                                    "match_id string, value string, partition int, offset long")
    assert jobs.insight_log_rows(records).select("offset").distinct().count() == 16


def test_of_repeated_members_the_last_counts(spark):
    """Members written twice by a careless producer, made up for the test."""
    event = '{"index": 1, "index": 2, "type": {"id": 1, "name": "PASS", "name": "SHOT"}, "period": "x", "period": 1}'
    insight = '{"matchId": "M", "team": "A", "team": "B", "insight": "i", "tempoRegulamentar": null}'
    log = log_frame(spark, [("M", event, 0, 0), ("M", insight, 0, 1)])
    (row,) = decode.decode_events(log.where("offset = 0")).collect()
    assert (row["index"], row.type.name, row.period) == (2, "SHOT", 1) and decode.rejected_events(log.where("offset = 0")).isEmpty()
    assert [r.team for r in decode.decode_insights(log.where("offset = 1")).collect()] == ["B"]
