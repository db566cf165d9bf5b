"""Match clock, attack zone and score rules on hand-made rows."""

from pyspark.sql import functions as F

from conftest import log_frame
from touchline.functions.clock import match_clock
from touchline.operators import events, logframes, score


def test_match_clock(spark):
    times = [None, float("nan"), 59.99, 60.0, 2700.5, 6000.0, -5.5]
    want = ["[00:00]", "[00:00]", "[00:59]", "[01:00]", "[45:00]", "[100:00]", "[00:-5]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t double")
    got = [r.c for r in df.select(match_clock(F.col("t")).alias("c")).orderBy("i").collect()]
    assert got == want


def test_attack_zone(spark):
    rows = []
    for team in ["Team A", "Team B", "team a", "Unknown"]:
        for period in [1, 2, 3]:
            for x in [0.33, 0.34, 0.66, 0.67, float("nan")]:
                rows.append((team, period, x))
    df = spark.createDataFrame(rows, "team_name string, period int, x double")
    got = df.withColumn("z", events.in_attack_zone(F.col("team_name"), F.col("period"), F.col("x"))).collect()
    for r in got:
        if r.x != r.x or r.period == 3:
            want = False
        elif r.team_name == "Team A":
            want = r.x >= 0.67 if r.period == 1 else r.x <= 0.33
        else:
            want = r.x <= 0.33 if r.period == 1 else r.x >= 0.67
        assert r.z == want, (r.team_name, r.period, r.x)


# The event texts below are made up for the test.
def _ev(key, type_name, subtypes, team):
    import json
    body = {"index": 1, "type": None if type_name is None else {"id": "1", "name": type_name},
            "subtypes": None if subtypes is None else [{"id": "9", "name": s} for s in subtypes],
            "team": None if team is None else {"id": team[0], "name": team[1]},
            "end": {"frame": 1, "time": 10.0, "x": 0.5, "y": 0.5}}
    return key, json.dumps(body)


def test_score_rules(spark):
    seq = [
        _ev("M1", "SHOT", ["HEAD", "GOAL"], ("FIFATMA", "Team A")),
        _ev("M1", "SHOT", ["GOAL", "GOAL"], ("AWAY", "Team B")),
        _ev("M1", "PASS", ["GOAL"], ("FIFATMA", "Team A")),
        _ev("M1", "SHOT", ["goal"], ("FIFATMA", "Team A")),
        _ev("M1", "SHOT", ["GOAL"], None),
        _ev("M1", "SHOT", ["GOAL"], ("OTHER", "Team A")),
        _ev("M2", "PASS", None, ("AWAY", "Team B")),
        _ev("M3", None, None, None),
        _ev(None, "SHOT", ["GOAL"], ("FIFATMA", "Team A")),
    ]
    log = log_frame(spark, [(k, v, 0, i) for i, (k, v) in enumerate(seq)])
    ev = logframes.enriched_events(log)
    board = {r.match_id: (r.goals_a, r.goals_b) for r in score.scoreboard(ev).collect()}
    assert board == {"M1": (1, 3), "M2": (0, 0), "Game_Unknown": (1, 0)}
    run = score.running_score(score.goals(ev)).orderBy("offset").collect()
    assert [(r.match_id, r.goals_a, r.goals_b) for r in run] == [
        ("M1", 1, 0), ("M1", 1, 1), ("M1", 1, 2), ("M1", 1, 3), ("Game_Unknown", 1, 0)]
    assert run[0].message == "GOOOOOOOOOOOOOOOOL! [M1 | Tempo: [00:10]] -- PLACAR: Team A 1 x 0 Team B"
