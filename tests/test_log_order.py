"""Live readers give the batch rows whatever files, batches and order the records of a log come in."""

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import log_frame
from touchline.plans import live_jobs, raw_log_jobs
from touchline.sources import workspace
from touchline.streaming import jobs, offsets, sinks, state
from touchline.streaming.sinks import EpochSink, log_stream, run_available


def rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def shuffled(spark, data_dir):
    """The raw log dealt at random over eight files, in a tables folder of its own."""
    folder = workspace.fresh_dir(spark, "shuffled")
    log = spark.read.parquet(os.path.join(data_dir, "sf0.01", "raw_log.parquet"))
    log.repartition(8, F.xxhash64("partition", "offset")).write.parquet(f"{folder}/raw_log.parquet")
    return folder


def test_sets_of_offsets():
    draw = random.Random(5)
    for _ in range(200):
        parts = [[draw.randrange(60) for _ in range(draw.randrange(30))] for _ in range(3)]
        got = offsets.union(*(offsets.ranges_of(np.array(p, np.int64)) for p in parts))
        every = set().union(*parts)
        assert [x for a, b in got.tolist() for x in range(a, b)] == sorted(every)
        assert offsets.holds(got, np.arange(70)).tolist() == [x in every for x in range(70)]
        assert offsets.complete_up_to(got) == next(x for x in range(100) if x not in every)


def test_pages_of_offsets():
    draw, page = random.Random(6), offsets.PAGE
    for _ in range(100):
        parts = [[draw.randrange(8) * page // 2 + draw.randrange(5) for _ in range(draw.randrange(30))] + [*range(draw.randrange(2 * page))] for _ in range(3)]
        lacks = offsets.ranges_of(np.array([draw.randrange(3 * page) for _ in range(50)] + [*range(page, draw.randrange(page, 4 * page))]))
        got = offsets.unpacked(offsets.packed(offsets.merged(*(offsets.pages_of(np.array(p, np.int64)) for p in parts))))
        every, numbers = set().union(*parts), np.arange(5 * page)
        assert offsets.were_read(got, numbers).tolist() == [x in every for x in numbers.tolist()]
        there = offsets.were_read(got, numbers) | offsets.holds(lacks, numbers)
        assert offsets.complete_up_to(lacks, got) == np.flatnonzero(~there)[0]


def test_offsets_of_all_files_are_gathered_before_they_are_dealt_out(spark):
    """Eight files share all stretches of a log: a shard hears of them once, in no more than a bit for each offset."""
    log = spark.range(0, 40_000, 1, 8).select(F.lit(0).alias("partition"), F.col("id").alias("offset")).repartition(8, F.xxhash64("offset"))
    news = state._offsets_for_all(log, [("partition", "int"), ("offset", "bigint")]).collect()
    assert len(news) == state.SHARDS and all(len(r.arrived) < 40_000 / 8 for r in news)


class Kept(dict):
    """A map state held in memory."""

    getValue, containsKey, updateValue, removeKey = dict.get, dict.__contains__, dict.__setitem__, dict.pop

    def iterator(self):
        return iter(list(self.items()))


class Handle:
    def getMapState(self, *_):
        return Kept()


def test_a_long_match_is_applied_in_short_stretches(monkeypatch):
    """One match fills the log: the rule gets all its records in order, but never more than a stretch at a time."""
    monkeypatch.setattr(state, "TURN_BITS", 4, raising=False)
    got = []

    class Listed(state.ScoreRule):
        def apply(self, goals, known):
            got.append(goals["offset"].tolist())
            return super().apply(goals, known)

    reader = state.InLogOrder(Listed(), {0: [(200, offsets.END)]}, "none")
    reader.init(Handle())
    order = random.Random(7).sample(range(200), 200)
    scores = []
    for batch in (order[:90], order[90:] + order[:5]):
        goals = pd.DataFrame({"shard": 0, "match_id": "M", "partition": 0, "offset": batch, "side": "A", "match_clock": "[00:00]", "arrived": None})
        news = goals.head(1).assign(offset=-1, arrived=[offsets.packed(offsets.pages_of(np.array(batch)))])
        frames = [goals[:40], pd.concat([goals[30:70], news]), goals[70:]]
        scores += [row for found in reader.handleInputRows((0,), iter(frames), None) for row in found[["offset", "goals_a"]].itertuples(index=False, name=None)]
    assert scores == [(i, i + 1) for i in range(200)]
    assert sum(got, []) == list(range(200)) and max(map(len, got)) <= 16


def test_missing_offsets(spark):
    """Gaps inside a bitmap, of whole bitmaps and at their borders, with copies."""
    have = [0, 1, 1, 5, *range(32_760, 32_770), 200_000]
    log = log_frame(spark, [("M", None, 0, o) for o in have] + [("M", None, 3, 7)])
    missing = offsets.missing_offsets(log)
    assert missing[0] == [(2, 5), (6, 32_760), (32_770, 200_000), (200_001, offsets.END)]
    assert missing[3] == [(0, 7), (8, offsets.END)] and offsets.missing_offsets(log.limit(0)) == {}
    full = log_frame(spark, [("M", None, 0, o) for o in range(65_536)])
    assert offsets.missing_offsets(full) == {0: [(65_536, offsets.END)]}


def test_backlog_in_small_batches_of_shuffled_files(spark, data_dir, shuffled, monkeypatch):
    """Batches of about one file each: no goal and no alert is lost, and every score is right."""
    monkeypatch.setattr(sinks, "BATCH_BYTES", 100_000)
    want = raw_log_jobs.running_score(spark, shuffled)
    work = workspace.fresh_dir(spark, "score")
    got = live_jobs.score_job(spark, shuffled, work)
    assert rows(got, want.columns) == rows(want, want.columns)
    assert len([e for e in os.listdir(f"{work}/sink/rows".removeprefix("file:")) if e.startswith("epoch=")]) > 3
    want = raw_log_jobs.pressure_alerts_ingest_clock(spark, shuffled)
    assert rows(live_jobs.stream_pressure_alerts(spark, shuffled), want.columns) == rows(want, want.columns)


def test_files_that_come_late_are_waited_for(spark, shuffled):
    """The files come in three runs; with no offset given up, records wait across runs until the log is whole."""
    log = spark.read.parquet(f"{shuffled}/raw_log.parquet").withColumn("_run", F.pmod(F.xxhash64("offset"), F.lit(3)))
    source, checkpoint, sink = (workspace.fresh_dir(spark, n) for n in ("source", "checkpoint", "sink"))
    sink = EpochSink(sink)
    for run in range(3):
        log.where(F.col("_run") == run).drop("_run").write.mode("append").parquet(source)
        given_up = {} if run < 2 else offsets.missing_offsets(spark.read.parquet(source))
        run_available(jobs.score_feed(log_stream(spark, source), given_up), checkpoint, sink=sink)
    want = raw_log_jobs.running_score(spark, shuffled)
    assert rows(sink.read(spark), want.columns) == rows(want, want.columns)


def test_readers_start_from_stored_scores_and_states(spark, shuffled):
    """A new reader of the second half of a log, seeded with what the first half left, gives the lines of one run."""
    log = spark.read.parquet(f"{shuffled}/raw_log.parquet")
    middle = log.agg(F.max("offset")).first()[0] // 2
    folders = {half: workspace.fresh_dir(spark, half) for half in ("first", "second")}
    log.where(F.col("offset") < middle).write.parquet(f"{folders['first']}/raw_log.parquet")
    log.where(F.col("offset") >= middle).write.parquet(f"{folders['second']}/raw_log.parquet")
    scores = raw_log_jobs.scoreboard(spark, folders["first"])
    states = raw_log_jobs.pressure_state(spark, folders["first"])
    missing = offsets.missing_offsets(spark.read.parquet(f"{folders['second']}/raw_log.parquet"))
    for build, seeds, whole in ((jobs.score_feed, scores, raw_log_jobs.running_score), (jobs.pressure_feed, states, raw_log_jobs.pressure_alerts_ingest_clock)):
        sink = EpochSink(workspace.fresh_dir(spark, "seeded"))
        stream = log_stream(spark, f"{folders['second']}/raw_log.parquet")
        run_available(build(stream, missing, seeds), workspace.fresh_dir(spark, "checkpoint"), sink=sink)
        want = whole(spark, shuffled).where(F.col("offset") >= middle)
        assert want.count() and rows(sink.read(spark), want.columns) == rows(want, want.columns)
