"""Frames derived from a raw event log that several jobs share.

Copies of a captured record are equal in every column, so deduplication on
(partition, offset) commutes with filters and projections.  Each frame here
therefore filters and narrows first and deduplicates last, hashing only the
small rows that survive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import clock, rules
from touchline.functions.rules import DEFAULT, Rules
from touchline.operators import decode, events, scan

KEY = ["partition", "offset"]


def mentioning(log: DataFrame, types) -> DataFrame:
    """Records whose text can hold an event of one of ``types``.

    The text of such an event spells the name out or writes some letter as a
    ``\\u`` escape, so most other records are left out before they are decoded.
    """
    value = F.col("value")
    can_hold = value.contains("\\u")
    for name in types:
        can_hold = can_hold | value.contains(name)
    return log.filter(can_hold)


def enriched_events(log: DataFrame, r: Rules = DEFAULT, on_error: str = "drop", types=None) -> DataFrame:
    """Typed events with defaults and match clock; copies not yet removed.

    A caller that keeps only some event ``types`` names them, and other records
    are then mostly not decoded, unless an undecodable record must stop the job.
    """
    if types and on_error == "drop":
        log = mentioning(log, types)
    typed = events.typed_events(decode.decode_events(log, on_error))
    return events.with_match_clock(events.with_defaults(typed, r))


def actions_undeduplicated(log: DataFrame, r: Rules = DEFAULT) -> DataFrame:
    """On-ball actions with zone flag, record timestamp and match clock, copies kept."""
    ev = events.ball_actions(enriched_events(log, r, types=rules.BALL_ACTION_TYPES))
    narrow = ev.select("match_id", "partition", "offset", "timestamp", "team_name", "type_name", "period",
                       F.col("start.x").alias("x"), F.col("start.time").alias("start_time"), "match_clock")
    return events.with_attack_zone(narrow, r)


def actions(log: DataFrame, r: Rules = DEFAULT) -> DataFrame:
    """Distinct on-ball actions with zone flag, record timestamp and match clock."""
    return actions_undeduplicated(log, r).dropDuplicates(KEY)


def record_positions(log: DataFrame, r: Rules = DEFAULT) -> DataFrame:
    """0-based position of every distinct record within its match, in log order.

    Every record counts, decodable or not.  The count is a blocked scan, so a
    match holding a large share of the log is still counted in parallel.
    """
    narrow = log.select(F.coalesce(F.col("key"), F.lit(r.unknown_match)).alias("match_id"),
                        "partition", "offset").dropDuplicates(KEY)
    counted = scan.running_sums(narrow, ["match_id"], events.LOG_ORDER, {"_n": F.lit(1)})
    return counted.select("match_id", "partition", "offset", (F.col("_n") - 1).alias("pos"))


def clocked_actions(log: DataFrame, source: str = "ingest", r: Rules = DEFAULT, distinct: bool = True) -> DataFrame:
    """On-ball actions with ``now``, the clock the pressure window runs on.

    ``ingest``: record timestamp in milliseconds; ``replay``: 23 ms per record
    of the match; ``match``: the action's match time, rows without it dropped.
    With ``distinct=False`` copies are kept, for a consumer that removes them
    in its own shuffle.
    """
    acts = actions(log, r) if distinct or source == "replay" else actions_undeduplicated(log, r)
    if source == "ingest":
        return acts.withColumn("now", clock.ingest_ms(F.col("timestamp")))
    if source == "replay":
        pos = record_positions(log, r)
        return acts.join(pos, ["match_id", "partition", "offset"]).withColumn(
            "now", F.col("pos") * F.lit(r.replay_step_ms))
    if source == "match":
        return acts.withColumn("now", clock.match_ms(F.struct(F.col("start_time").alias("time")))).filter(
            F.col("now").isNotNull())
    raise ValueError("clock source must be 'ingest', 'replay' or 'match'")
