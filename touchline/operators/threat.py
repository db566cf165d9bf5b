"""The worth of places on the pitch, and how far players move the ball to better ones.

A place is worth the chance that play there ends in a goal: directly, or by
moving on to another place.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.rules import DEFAULT, Rules
from touchline.operators import score

#: Cells along and across the pitch.
LONG, WIDE = 16, 12


def cell(x: Column, y: Column) -> Column:
    """The number of the cell that holds a position; those off the pitch count for the nearest."""
    def part(v, n):
        return F.greatest(F.lit(0), F.least(F.lit(n - 1), F.floor(v * n).cast("int")))
    return part(x, LONG) * WIDE + part(y, WIDE)


def pitch_actions(actions: DataFrame, r: Rules = DEFAULT) -> DataFrame:
    """On-ball actions of the two halves with their start cell, and their end cell if they move the ball.

    All teams are seen attacking towards high x.
    """
    home, second = F.col("team_name") == r.home_name, F.col("period") == 2
    turned = home == second

    def seen(place):
        return cell(*(F.when(turned, 1 - F.col(f"{place}.{axis}")).otherwise(F.col(f"{place}.{axis}")) for axis in "xy"))
    moves = (F.col("type_name") == "CARRY") | ((F.col("type_name") == "PASS") & F.col("to").isNotNull())
    arrives = F.col("end.x").isNotNull() & F.col("end.y").isNotNull()
    return actions.where(F.col("period").isin(1, 2) & F.col("start.y").isNotNull()).select(
        "match_id", "partition", "offset", "team_name", F.coalesce(F.col("from.name"), F.lit(r.unknown_name)).alias("player"),
        seen("start").alias("start_cell"), F.when(moves & arrives, seen("end")).alias("end_cell"),
        F.coalesce(score.is_goal(), F.lit(False)).alias("goal"))


def cell_values(actions: DataFrame) -> np.ndarray:
    """The worth of every cell, from all actions.

    Worth is goals plus the worth of the cells where moves end, per action.  Cells from which
    no goal can be reached are worth nothing; the others have one solution.  Only
    counts per pair of cells leave the cluster.
    """
    cells = LONG * WIDE
    total, goals, moved = np.zeros(cells), np.zeros(cells), np.zeros((cells, cells))
    for r in actions.groupBy("start_cell", "end_cell").agg(F.count("*").alias("n"), F.count_if("goal").alias("goals")).collect():
        total[r.start_cell] += r.n
        goals[r.start_cell] += r.goals
        if r.end_cell is not None:
            moved[r.start_cell, r.end_cell] += r.n
    scoring = goals > 0
    while (more := scoring | (moved[:, scoring].sum(axis=1) > 0)).sum() > scoring.sum():
        scoring = more
    values, at = np.zeros(cells), np.flatnonzero(scoring)
    share = moved[np.ix_(at, at)] / total[at, None]
    values[at] = np.linalg.solve(np.eye(len(at)) - share, goals[at] / total[at])
    return values


def player_threat(actions: DataFrame) -> DataFrame:
    """Per match, team and player the moves and the summed worth of where they began and ended."""
    worth = F.array(*map(F.lit, cell_values(actions).tolist()))
    return actions.where("end_cell is not null").groupBy("match_id", "team_name", "player").agg(
        F.count("*").alias("moves"), F.sum(worth[F.col("start_cell")]).alias("value_before"), F.sum(worth[F.col("end_cell")]).alias("value_after"))
