"""Possessions, threat, true results, the rule's backtest and late records, on logs made up for these tests and against other jobs."""

import json
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import log_frame
from touchline.operators import possession
from touchline.plans import match_analysis, raw_log_jobs
from touchline.sources import workspace

HOME, AWAY = {"id": "FIFATMA", "name": "Team A"}, {"id": "FIFATMB", "name": "Team B"}
GOAL = [{"id": "2", "name": "GOAL"}]
T0 = 1_790_000_000


def event(kind="PASS", team=HOME, player=None, subtypes=None, start=(0.9, 0.5), end=(0.9, 0.5), period=1, index=1):
    places = {n: {"frame": 1, "time": 1.0, "x": p[0], "y": p[1]} for n, p in (("start", start), ("end", end))}
    who = player and {"id": player, "name": player}
    return json.dumps({"index": index, "team": team, "type": {"id": "1", "name": kind}, "subtypes": subtypes, **places, "period": period, "from": who, "to": who})


def folder_of(spark, rows):
    """A tables folder whose raw log holds (key, value, partition, offset, second) rows, some of them twice."""
    folder = workspace.fresh_dir(spark, "analysis")
    log = log_frame(spark, [r[:4] for r in rows]).drop("timestamp").join(
        spark.createDataFrame([(r[2], r[3], T0 + r[4]) for r in rows], "partition int, offset long, at long"), ["partition", "offset"])
    log = log.select("key", "value", "partition", "offset", F.timestamp_seconds("at").alias("timestamp"))
    log.union(log.where("offset % 2 = 0")).write.parquet(f"{folder}/raw_log.parquet")
    return folder


@pytest.fixture(scope="module")
def season(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_match_ids_and_results(spark):
    loose = event("SHOT", subtypes=GOAL[0], index=7)
    rows = [("Game_1", event(player="ann"), 0, 0, 0), ("Game_1", event("SHOT", subtypes=GOAL), 0, 1, 10), (" game_1 ", loose, 0, 2, 20),
            ("Game_2", event(player="ann"), 1, 0, 100), ("Game_2", event(player="bob"), 1, 1, 110), ("Game_1", event(player="bob"), 0, 3, 130),
            (None, event("SHOT", player="ann", subtypes=GOAL, team=AWAY), 2, 0, 40), (None, event(player="ann"), 2, 1, 50),
            (None, event(player="bob"), 2, 2, 120), (None, event(player="eve"), 2, 3, 5), (None, None, 2, 4, 6), (None, "{", 2, 5, 6),
            ("Game_1", event("SHOT", subtypes=GOAL), 0, 4, 900)]
    folder = folder_of(spark, rows)
    found = {(r.partition, r.offset): (r.match_id, r.action) for r in match_analysis.recover_match_ids(spark, folder).collect()}
    assert len(found) == len(rows) and found[0, 0] == ("Game_1", "kept") and found[0, 2] == ("Game_1", "respelled")
    assert found[2, 0] == ("Game_1", "recovered") and {found[2, i] for i in (1, 2, 3, 4, 5)} == {(None, "lost")}
    results = {r.match_id: tuple(r)[1:] for r in match_analysis.corrected_results(spark, folder).collect()}
    # The repeated goal of Game_1 counts once, the loosely written one and the recovered one count too.
    assert results == {"Game_1": (6, 5, 2, 1), "Game_2": (2, 2, 0, 0)}


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_possessions_across_blocks(spark, block):
    rows = [("M", o, team, period) for o, (team, period) in enumerate([("A", 1)] * 4 + [("B", 1)] * 2 + [("A", 1)] + [("A", 2)] * 3)]
    acts = spark.createDataFrame(rows, "match_id string, offset long, team_name string, period int").withColumns(
        {"partition": F.lit(0), "type_name": F.lit("PASS"), "goal": F.lit(False), "player": F.col("offset").cast("string"), "match_clock": F.lit(""),
         "start_x": F.when(F.col("offset") > 0, 0.5), "end_x": F.lit(None).cast("double")})
    found = sorted((r.offset, r.team_name, r.actions, r.players, r.start_x) for r in possession.possessions(acts, block).collect())
    assert found == [(0, "A", 4, 4, None), (4, "B", 2, 2, 0.5), (6, "A", 1, 1, 0.5), (7, "A", 3, 3, 0.5)]


def test_worth_of_places(spark):
    """One cell shoots and scores half of the time, another only passes there, a third keeps the ball for ever."""
    near, far, lost = (0.99, 0.5), (0.5, 0.5), (0.1, 0.1)
    rows = [event("SHOT", subtypes=GOAL, start=near, player="x"), event("SHOT", start=near, player="x"), event("CARRY", start=far, end=near, player="x"),
            event("CARRY", start=(0.01, 0.5), end=(0.5, 0.5), team=AWAY, player="y"), event(start=lost, end=lost, player="z"), event(period=3, player="x")]
    folder = folder_of(spark, [("M", v, 0, i, i) for i, v in enumerate(rows)])
    found = {r.player: (r.moves, r.value_before, r.value_after) for r in match_analysis.player_threat(spark, folder).collect()}
    # The away team's carry is seen from the other side: from the scoring cell back to the middle.
    values = np.linalg.solve([[1, -1 / 3], [-1, 1]], [1 / 3, 0])
    assert found["x"] == pytest.approx((1, values[1], values[0])) and found["y"] == pytest.approx((1, values[0], values[1]))
    assert found["z"] == (1, 0.0, 0.0)


def test_backtest_holds_the_outcomes_of_the_rule(spark, season):
    rows = {(r.window_ms, r.threshold): (r.alerts, r.shots, r.goals) for r in match_analysis.pressure_rule_backtest(spark, season).collect()}
    outcomes = raw_log_jobs.pressure_outcomes(spark, season).collect()
    assert len(rows) == 16 and rows[10_000, 10] == (len(outcomes), sum(bool(o.by_team) for o in outcomes), sum(bool(o.by_team and o.goal) for o in outcomes))
    assert all(rows[w, 5][0] >= rows[w, 10][0] >= rows[w, 20][0] for w in match_analysis.WINDOWS_MS)


def test_late_records_equal_a_log_written_in_order_of_creation(spark, season):
    """The corrected lines are those of a log whose offsets follow the timestamps."""
    log = spark.read.parquet(f"{season}/raw_log.parquet").dropDuplicates(["partition", "offset"]).toPandas()
    log = log.sort_values(["timestamp", "offset", "partition"], kind="stable").reset_index(drop=True)
    place = {i: (p, o) for i, (p, o) in enumerate(zip(log["partition"], log["offset"]))}
    folder = workspace.fresh_dir(spark, "created")
    spark.createDataFrame(log.assign(offset=log.index, partition=0), "key string, value string, partition int, offset long, timestamp timestamp") \
        .write.parquet(f"{folder}/raw_log.parquet")

    def lines(at, where=lambda r: (r.partition, r.offset)):
        scored = {("score", *where(r)): r.message for r in raw_log_jobs.running_score(spark, at).collect()}
        return scored | {("insight", *where(r)): r.team for r in raw_log_jobs.pressure_alerts_ingest_clock(spark, at).collect()}
    printed, corrected = lines(season), lines(folder, lambda r: place[r.offset])
    want = {k for k in {*printed, *corrected} if printed.get(k) != corrected.get(k)}
    found = match_analysis.late_record_corrections(spark, season).collect()
    assert want and Counter((r.sink, r.partition, r.offset) for r in found) == Counter(want)
    for r in found:
        for line, known in ((r.printed, printed), (r.corrected, corrected)):
            assert (line is None) == ((r.sink, r.partition, r.offset) not in known)
