"""The text feeds: shot alerts, card warnings, pass commentary and insight lines.

These are stateless per record, so the same functions serve batch jobs over a
whole log and streaming readers.  Each takes typed events that already carry
``with_defaults`` and ``match_clock`` columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import messages, rules
from touchline.functions.rules import DEFAULT, Rules


def shot_alerts(events: DataFrame) -> DataFrame:
    """One alert per SHOT, goals included: match_id, partition, offset, team, match_clock, message."""
    shots = events.filter(F.col("type.name") == rules.SHOT)
    return shots.select(
        F.col("alert_match_id").alias("match_id"), "partition", "offset",
        F.col("team_name").alias("team"), "match_clock",
        messages.shot_line(F.col("alert_match_id"), F.col("match_clock"), F.col("team_name")).alias("message"))


def card_alerts(events: DataFrame) -> DataFrame:
    """One warning per CARD; colour and player are not read."""
    cards = events.filter(F.col("type.name") == rules.CARD)
    return cards.select(
        F.col("alert_match_id").alias("match_id"), "partition", "offset",
        F.col("team_name").alias("team"), "match_clock",
        messages.card_line(F.col("alert_match_id"), F.col("match_clock"), F.col("team_name")).alias("message"))


def pass_commentary(events: DataFrame, r: Rules = DEFAULT) -> DataFrame:
    """One sentence per PASS naming passer and receiver ('Unknown' when missing)."""
    passes = events.filter(F.col("type.name") == rules.PASS)
    passer = F.coalesce(F.col("from.name"), F.lit(r.unknown_name))
    receiver = F.coalesce(F.col("to.name"), F.lit(r.unknown_name))
    return passes.select(
        "match_id", "partition", "offset", passer.alias("passer"), receiver.alias("receiver"), "match_clock",
        messages.pass_line(F.col("match_clock"), passer, receiver).alias("message"))


def insight_feed(insights: DataFrame, extra=()) -> DataFrame:
    """One line per decoded insight, whatever its text; null members print as 'null'."""
    return insights.select(
        "offset", "match_id", "team", "insight", "match_clock", *extra,
        messages.insight_line(F.col("match_id"), F.col("match_clock"), F.col("insight"),
                              F.col("team")).alias("message"))
