"""Event-level projections and filters shared by every feed.

All comparisons are exact and case-sensitive.  Keys are never trimmed or
case-folded: 'Game_1 ' and 'game_1' are matches of their own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import clock, rules
from touchline.functions.rules import DEFAULT, Rules

# Order of records within a match: log offset, ties broken on partition.
LOG_ORDER = ["offset", "partition"]


def typed_events(events: DataFrame) -> DataFrame:
    """Drop null events and events without a type; a type with a null name is kept."""
    return events.filter(F.col("type").isNotNull())


def team_name(r: Rules = DEFAULT):
    return F.coalesce(F.col("team.name"), F.lit(r.unknown_name))


def with_defaults(events: DataFrame, r: Rules = DEFAULT) -> DataFrame:
    """Add the match ids and team fields with the fixed stand-ins for missing values.

    ``match_id`` is the key or 'Game_Unknown' (score and pressure readers),
    ``alert_match_id`` the key or 'Unknown_Game' (shot and card feeds),
    ``team_name`` the team's name or 'Unknown', ``team_id`` the id or null.
    """
    return events.select(
        "*",
        F.coalesce(F.col("key"), F.lit(r.unknown_match)).alias("match_id"),
        F.coalesce(F.col("key"), F.lit(r.unknown_alert_match)).alias("alert_match_id"),
        team_name(r).alias("team_name"),
        F.col("team.id").alias("team_id"),
        F.col("type.name").alias("type_name"),
    )


def with_match_clock(events: DataFrame) -> DataFrame:
    """Add ``match_clock`` '[MM:SS]' from each event's end time."""
    return events.withColumn("match_clock", clock.event_clock(F.col("end")))


def is_ball_action() -> "F.Column":
    return F.col("type.name").isin(*rules.BALL_ACTION_TYPES) & F.col("start.x").isNotNull()


def ball_actions(events: DataFrame) -> DataFrame:
    """Keep PASS, SHOT and CARRY events with a start position (NaN counts as present).

    Everything else is invisible to the pressure rule: it neither counts nor
    breaks a streak.
    """
    return events.filter(is_ball_action())


def in_attack_zone(team: "F.Column", period: "F.Column", x: "F.Column", r: Rules = DEFAULT):
    """True when the action is in the acting team's attacking third.

    The home team (by name) attacks high x in period 1 and low x in period 2;
    every other team, 'Unknown' included, the reverse.  Other periods and NaN
    are never in the zone.  Bounds are inclusive and x is compared as given.
    """
    high = x >= F.lit(r.zone_high)
    low = x <= F.lit(r.zone_low)
    home = team == F.lit(r.home_name)
    zone = (F.when(home & (period == 1), high)
            .when(home & (period == 2), low)
            .when(~home & (period == 1), low)
            .when(~home & (period == 2), high)
            .otherwise(F.lit(False)))
    return F.coalesce(~F.isnan(x) & zone, F.lit(False))


def with_attack_zone(actions: DataFrame, r: Rules = DEFAULT) -> DataFrame:
    """Add ``in_zone`` to ball actions that carry ``team_name``, ``period`` and ``x``."""
    return actions.withColumn("in_zone", in_attack_zone(F.col("team_name"), F.col("period"), F.col("x"), r))
