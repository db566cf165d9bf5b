"""Jobs that clean, audit and resume the logs, on small logs made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import log_frame
from touchline.operators import decode, repair, scan
from touchline.plans import document_jobs, insight_log_jobs, live_jobs, raw_log_jobs, reader_jobs
from touchline.sources import workspace

HOME = {"id": "FIFATMA", "name": "Team A"}
T0 = 1_790_000_000


def event(kind, second=0, subtypes=None, x=0.9):
    place = {"frame": 1, "time": float(second), "x": x, "y": 0.5}
    return json.dumps({"index": 1, "team": HOME, "type": {"id": "1", "name": kind}, "subtypes": subtypes,
                       "start": place, "end": place, "period": 1, "from": None, "to": None})


GOAL = [{"id": "2", "name": "GOAL"}]


@pytest.fixture(scope="module")
def folder(spark):
    """Ten passes in the zone, a card, an unreadable record, then a goal; the score reader stopped after them."""
    values = [event("PASS", i) for i in range(10)] + [event("CARD", 11), '{"period": "x"}', event("SHOT", 12, GOAL)]
    rows = [("M", v, 0, i, None) for i, v in enumerate(values)] + [(None, event("SHOT", 3, GOAL), 1, 0, None)]
    path = workspace.fresh_dir(spark, "tables")
    raw = log_frame(spark, rows).withColumn("timestamp", F.timestamp_seconds(F.lit(T0) + F.col("offset") / 10))
    raw.union(raw).write.parquet(f"{path}/raw_log.parquet")
    insight = json.dumps({"matchId": "M", "team": "Team A", "insight": "Pressão ofensiva alta",
                          "tempoRegulamentar": "[00:09]"})
    log_frame(spark, [("M", insight, 0, 0), ("M", insight, 0, 1), ("M", "", 0, 2), (None, None, 0, 3)]) \
        .withColumn("timestamp", F.timestamp_seconds(F.lit(T0))).write.parquet(f"{path}/insight_log.parquet")
    commits = [("score-reader", "events-raw", 0, 13, T0), ("shot-reader", "events-raw", 0, 13, T0),
               ("shot-reader", "events-raw", 0, 5, T0 + 1), ("insight-reader", "events-raw", 0, 9, T0)]
    spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, at long") \
        .select("group_id", "topic", "partition", "committed_offset", F.timestamp_seconds("at").alias("committed_at"),
                F.lit(None).cast("string").alias("metadata")).write.parquet(f"{path}/reader_commits.parquet")
    return path


def places(df, *extra):
    return sorted(tuple(r) for r in df.select(*extra, "partition", "offset").collect())


def test_readers_resume_at_their_own_positions(spark, folder):
    target = workspace.fresh_dir(spark, "resumed")
    lines = reader_jobs.resume_readers(spark, folder, target)
    assert places(lines, "group_id") == [
        ("card-reader", 0, 10), ("insight-reader", 0, 0), ("insight-reader", 0, 1), ("pressure-detector", 0, 9),
        ("score-reader", 1, 0), ("shot-reader", 0, 12), ("shot-reader", 1, 0)]
    assert places(spark.read.parquet(f"{target}/quarantine"), "topic") == [("events-raw", 0, 11), ("insights", 0, 2)]
    ends = spark.read.parquet(f"{target}/positions").where("group_id = 'score-reader'")
    assert {(r.partition, r.committed_offset) for r in ends.collect()} == {(0, 13), (1, 1)}


def test_readers_share_one_decoding_of_the_raw_log(spark, folder, monkeypatch):
    decoded, decoding = [], decode.with_event_decoding
    monkeypatch.setattr(decode, "with_event_decoding", lambda log, *how: decoded.append(log) or decoding(log, *how))
    reader_jobs.resume_readers(spark, folder)
    assert len(decoded) == 1


def test_pressure_outcome_is_the_next_shot_of_the_match(spark, folder):
    row, = raw_log_jobs.pressure_outcomes(spark, folder).collect()
    assert tuple(row) == ("M", 0, 9, "Team A", "[00:09]", 0, 12, "Team A", True, True)


def test_next_values_across_blocks(spark):
    rows = [("M", i, i if i in (3, 9) else None) for i in range(12)] + [("N", 0, None)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    for block in (1, 4, 100):
        got = {(r.k, r.at): r.v for r in scan.next_values(df, ["k"], ["at"], "v", block).collect()}
        assert [got["M", i] for i in range(12)] == [3] * 4 + [9] * 6 + [None] * 2 and got["N", 0] is None


def test_delivery_audit_counts_both_sides(spark, folder):
    row, = insight_log_jobs.insight_delivery_audit(spark, folder).collect()
    assert (row.match_id, row.expected, row.delivered, row.status) == ("M", 1, 2, "surplus")


def test_repair(spark):
    lone = event("SHOT", subtypes=GOAL[0])
    log = log_frame(spark, [("M", event("PASS"), 0, 0), ("M", event("PASS"), 0, 1), ("M", lone, 0, 2), ("M", "{", 0, 3),
                            (None, None, 0, 4), (None, None, 0, 5), ("M", event("PASS"), 1, 0)])
    got = {(r.partition, r.offset): r for r in repair.repair_records(log.union(log)).collect()}
    assert {k: r.action for k, r in got.items()} == {
        (0, 0): "kept", (0, 1): "retry", (0, 2): "repaired", (0, 3): "quarantined", (0, 4): "kept", (0, 5): "retry",
        (1, 0): "kept"}
    assert got[0, 2].subtypes[0].name == "GOAL" and got[0, 1].type is None
    assert (got[0, 3].value, got[0, 3].reason) == ("{", "malformed")


def test_live_jobs_go_on_in_the_same_folder(spark, folder):
    for job, want in ((live_jobs.shot_alert_job, [(0, 12), (1, 0)]), (live_jobs.pressure_detection_job, [(0, 9)]),
                      (live_jobs.stream_rejected_insights, [(0, 2)])):
        work = workspace.fresh_dir(spark, "live")
        assert places(job(spark, folder, work)) == want
        assert places(job(spark, folder, work)) == want
        if job is not live_jobs.stream_rejected_insights:
            assert places(spark.read.parquet(f"{work}/quarantine/rows")) == [(0, 11)]
        if job is live_jobs.pressure_detection_job:
            assert spark.read.parquet(f"{work}/sink/insight-log").select("key", "source_offset").collect() == [("M", 9)]


def test_documents_are_published_once(spark):
    path, target = workspace.fresh_dir(spark, "documents"), workspace.fresh_dir(spark, "published")
    body = '{"data": [%s, %s]}' % (event("PASS"), event("SHOT"))
    spark.createDataFrame([("in/M.json", "{", T0), ("in/M.json", body, T0 + 1), ("in/N.json", "{", T0)],
                          "file_name string, body string, at long") \
        .select("file_name", "body", F.timestamp_seconds("at").alias("modified_at")).write.parquet(f"{path}/match_files.parquet")
    for _ in range(2):
        rows = document_jobs.ingest_match_files(spark, path, target).collect()
        assert sorted((r.match_id, r.seq, json.loads(r.event)["type"]["name"]) for r in rows) == [
            ("M", 0, "PASS"), ("M", 1, "SHOT")]
        assert [r.file_name for r in spark.read.parquet(f"{target}/rejected").collect()] == ["in/N.json"]


def test_rebuilt_log_decodes_to_the_same_events(spark, data_dir):
    target = workspace.fresh_dir(spark, "rebuilt")
    records = raw_log_jobs.repair_raw_log(spark, f"{data_dir}/sf0.001", target)
    clean = records.where("action in ('kept', 'repaired')").drop("action")
    again = decode.decode_events(spark.read.parquet(f"{target}/log")).select(clean.columns)
    assert again.count() == clean.count() > 0
    assert clean.exceptAll(again).count() == 0
