"""Live readers give the batch rows under any split into batches and across a restart.

The raw log is delivered as several files cut on offset ranges, so each
match's records arrive in log order while rows inside a file are shuffled.
Each file is one micro-batch; the readers stop half way and resume from
their checkpoints.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from touchline.plans import raw_log_jobs
from touchline.streaming import jobs
from touchline.streaming.sinks import EpochSink, log_stream, run_available

PARTS = 4


@pytest.fixture(scope="module")
def delivered(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    log = spark.read.parquet(f"{folder}/raw_log.parquet")
    top = log.agg(F.max("offset")).first()[0] + 1
    step = top // PARTS + 1
    work = tempfile.mkdtemp(prefix="stream-test-")
    return folder, log, step, work


def _deliver(spark, log, step, source, parts):
    for k in parts:
        piece = log.filter((F.col("offset") >= k * step) & (F.col("offset") < (k + 1) * step))
        piece.orderBy(F.rand(k)).coalesce(1).write.mode("append").parquet(source)


def _run_split(spark, log, step, work, name, build):
    source = f"{work}/{name}-source"
    sink = EpochSink(f"{work}/{name}-sink")
    checkpoint = f"{work}/{name}-checkpoint"
    for parts in (range(0, PARTS // 2), range(PARTS // 2, PARTS)):
        _deliver(spark, log, step, source, parts)
        run_available(build(log_stream(spark, source, max_files_per_trigger=1)), checkpoint, sink=sink)
    rows = sink.read(spark)
    epochs = rows.select("epoch").distinct().count()
    return rows.drop("epoch"), epochs


def _same(a, b):
    cols = b.columns
    assert sorted(map(tuple, a.select(*cols).collect())) == sorted(map(tuple, b.collect()))


def test_score_split_and_restart(spark, delivered):
    folder, log, step, work = delivered
    got, epochs = _run_split(spark, log, step, work, "score", jobs.score_feed)
    assert epochs >= 2
    _same(got, raw_log_jobs.running_score(spark, folder))


def test_pressure_split_and_restart(spark, delivered):
    folder, log, step, work = delivered
    got, _ = _run_split(spark, log, step, work, "pressure", jobs.pressure_feed)
    _same(got, raw_log_jobs.pressure_alerts_ingest_clock(spark, folder))


def test_shot_feed_split(spark, delivered):
    folder, log, step, work = delivered
    got, _ = _run_split(spark, log, step, work, "shots", jobs.shot_feed)
    _same(got, raw_log_jobs.shot_alerts(spark, folder))


def test_copies_in_later_batches_are_applied_once(spark, tmp_path):
    """A goal delivered again in a later batch changes neither the running score nor the board."""
    def record(offset, kind, subtypes="null"):
        value = f'{{"type":{{"id":1,"name":"{kind}"}},"subtypes":{subtypes},"team":{{"id":"FIFATMA","name":"A"}},"period":1}}'
        return ("Game_1", value, 0, offset, None)
    goal = '[{"id":2,"name":"GOAL"}]'
    schema = "key string, value string, partition int, offset long, timestamp timestamp"
    source = str(tmp_path / "log")
    feeds = {"score": (jobs.score_feed, "append"), "board": (jobs.score_board, "update")}
    sinks = {name: EpochSink(str(tmp_path / name)) for name in feeds}
    for batch in ([record(0, "PASS"), record(3, "SHOT", goal), record(3, "SHOT", goal)],
                  [record(3, "SHOT", goal), record(0, "PASS"), record(5, "SHOT", goal)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        for name, (build, mode) in feeds.items():
            run_available(build(log_stream(spark, source)), str(tmp_path / f"{name}-checkpoint"), sink=sinks[name], mode=mode)
    goals = sinks["score"].read(spark).orderBy("offset").collect()
    assert [(g.offset, g.goals_a + g.goals_b) for g in goals] == [(3, 1), (5, 2)]
    board = sinks["board"].read(spark).orderBy(F.desc("epoch")).first()
    assert board.goals_a + board.goals_b == 2
