"""Possessions: unbroken stretches of one team's passes, carries and shots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import events, scan, score
from touchline.operators.logframes import KEY


def possession_actions(enriched: DataFrame) -> DataFrame:
    """The passes, carries and shots of typed events with defaults and match clock, each record once."""
    acts = enriched.where(F.col("type_name").isin("PASS", "CARRY", "SHOT"))
    return acts.select("match_id", *KEY, "team_name", "period", "type_name", F.coalesce(score.is_goal(), F.lit(False)).alias("goal"),
                       F.col("from.name").alias("player"), "match_clock", F.col("start.x").alias("start_x"), F.col("end.x").alias("end_x")).dropDuplicates(KEY)


def possessions(actions: DataFrame, block_rows: int = scan.BLOCK_ROWS) -> DataFrame:
    """One row per longest run of actions of one team in one period, named by its first action.

    Runs are numbered by a blocked scan and then grouped, so neither a huge match
    nor an endless possession is gathered in one task.
    """
    side = F.concat_ws(" ", F.col("period"), F.col("team_name"))
    marked = actions.withColumns({"_side": side, "_all": F.lit(True), "_now": F.lit(0)})
    runs = scan.team_runs(marked, ["match_id"], events.LOG_ORDER, team="_side", flag="_all", now="_now", block_rows=block_rows)
    place = F.struct("offset", "partition")
    return runs.groupBy("match_id", "run").agg(
        F.min(place).alias("first"), F.first("team_name").alias("team_name"), F.first("period").alias("period"),
        F.count("*").alias("actions"), F.count_if(F.col("type_name") == "PASS").alias("passes"), F.count_if(F.col("type_name") == "SHOT").alias("shots"),
        F.count_if("goal").alias("goals"), F.count_distinct("player").alias("players"), F.min_by("match_clock", place).alias("start_clock"),
        F.max_by("match_clock", place).alias("end_clock"), F.min_by("start_x", place).alias("start_x"), F.max_by("end_x", place).alias("end_x")
    ).select("first.partition", "first.offset", "match_id", "team_name", "period", "actions", "passes", "shots", "goals", "players",
             "start_clock", "end_clock", "start_x", "end_x")
