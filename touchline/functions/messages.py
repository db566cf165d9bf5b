"""Text lines of the feeds, built with format_string on the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions import rules


def shot_line(match_id: Column, clock: Column, team: Column) -> Column:
    return F.format_string(rules.SHOT_LINE, match_id, clock, team)


def card_line(match_id: Column, clock: Column, team: Column) -> Column:
    return F.format_string(rules.CARD_LINE, match_id, clock, team)


def pass_line(clock: Column, passer: Column, receiver: Column) -> Column:
    return F.format_string(rules.PASS_LINE, clock, passer, receiver)


def insight_line(match_id: Column, clock: Column, insight: Column, team: Column) -> Column:
    """Insight feed line; a null member is written as 'null'."""
    def txt(c):
        return F.coalesce(c, F.lit("null"))
    return F.format_string(rules.INSIGHT_LINE, txt(match_id), txt(clock), txt(insight), txt(team))


def goal_line(match_id: Column, clock: Column, goals_a: Column, goals_b: Column) -> Column:
    return F.format_string(rules.GOAL_LINE, match_id, clock, goals_a, goals_b)
