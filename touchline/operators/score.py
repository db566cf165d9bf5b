"""Goals, the score board and the running score.

A goal is a SHOT with at least one subtype named exactly 'GOAL', counted once
however often GOAL appears; null subtypes are skipped.  It counts for side A
when the team id is the home id, otherwise for side B, including a missing
team.  There is no own-goal rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import messages, rules
from touchline.functions.rules import DEFAULT, Rules
from touchline.operators import scan


def is_goal() -> Column:
    has_goal = F.exists(F.col("subtypes"), lambda s: F.coalesce(s["name"] == F.lit(rules.GOAL), F.lit(False)))
    return (F.col("type.name") == rules.SHOT) & F.coalesce(has_goal, F.lit(False))


def side(r: Rules = DEFAULT) -> Column:
    return F.when(F.coalesce(F.col("team.id") == F.lit(r.home_id), F.lit(False)), F.lit("A")).otherwise(F.lit("B"))


def goals(events: DataFrame, r: Rules = DEFAULT) -> DataFrame:
    """Goal events with ``side``; keeps every input column."""
    return events.filter(is_goal()).withColumn("side", side(r))


def scoreboard(events: DataFrame, keys=("match_id",), r: Rules = DEFAULT) -> DataFrame:
    """Current score per match; every match with a typed event appears, 0-0 included.

    A plain grouped count: partial counts are combined map-side, so a match
    holding most of the log costs no more than any other.
    """
    g = F.coalesce(is_goal(), F.lit(False))
    a = g & (side(r) == "A")
    b = g & (side(r) == "B")
    return (events.groupBy(*keys)
            .agg(F.count_if(a).alias("goals_a"), F.count_if(b).alias("goals_b"))
            .select(*keys, F.lit(r.team_a_label).alias("team_a"), "goals_a", "goals_b",
                    F.lit(r.team_b_label).alias("team_b")))


def running_score(goal_rows: DataFrame, keys=("match_id",), order=("offset", "partition"),
                  block_rows: int = scan.BLOCK_ROWS) -> DataFrame:
    """Add ``goals_a``, ``goals_b`` (score after each goal) and the goal ``message``.

    ``goal_rows`` are the output of :func:`goals` with ``match_clock``.  Only
    goals are scanned, in blocks, so no match is gathered into one task.
    """
    scored = scan.running_sums(goal_rows, list(keys), list(order),
                               {"goals_a": (F.col("side") == "A").cast("int"),
                                "goals_b": (F.col("side") == "B").cast("int")}, block_rows)
    scored = scored.withColumn("goals_a", F.col("goals_a").cast("int")).withColumn(
        "goals_b", F.col("goals_b").cast("int"))
    return scored.withColumn("message", messages.goal_line(F.col("match_id"), F.col("match_clock"),
                                                          F.col("goals_a"), F.col("goals_b")))
