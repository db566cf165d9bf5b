"""The live readers of the system, each a checkpointed streaming query.

* shot, card and pass feeds: stateless lines per record;
* score: per-match score across batches, one line per goal;
* score board: per-match counts in update mode;
* pressure detector: per-match pressure state, insight records written to
  an insight log;
* insight feed: lines from an insight log;
* quarantine: undecodable raw records, so the readers go on past them.

Every function takes a streaming log frame and returns the streaming result;
:mod:`touchline.plans.live_jobs` wires them to sources, sinks and
checkpoints.  Copies of a captured record have the same partition and offset.
The score and pressure readers keep the offsets read as bits, which full pages
hardly take room for.  So do the stateless feeds, unless ``dedupe=False``, as for a Kafka source,
which never repeats an offset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import clock, rules
from touchline.functions.rules import DEFAULT, Rules
from touchline.functions.rows import keep_where
from touchline.operators import decode, encode, events, feeds, logframes, score
from touchline.streaming import state

# Tasks over which the score board spreads the events of one match that are no goals.
SLOTS = 64


def _dedupe(df: DataFrame, log: DataFrame, dedupe: bool) -> DataFrame:
    return state.read_once(df, log) if dedupe else df


def shot_feed(log: DataFrame, dedupe: bool = True, on_error: str = "drop") -> DataFrame:
    return _dedupe(feeds.shot_alerts(logframes.enriched_events(log, on_error=on_error, types=[rules.SHOT])), log, dedupe)


def card_feed(log: DataFrame, dedupe: bool = True, on_error: str = "drop") -> DataFrame:
    return _dedupe(feeds.card_alerts(logframes.enriched_events(log, on_error=on_error, types=[rules.CARD])), log, dedupe)


def pass_feed(log: DataFrame, dedupe: bool = True) -> DataFrame:
    return _dedupe(feeds.pass_commentary(logframes.enriched_events(log, types=[rules.PASS])), log, dedupe)


def quarantine(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Undecodable records with key, partition, offset, reason and the raw value."""
    return _dedupe(decode.rejected_events(log, with_value=True), log, dedupe)


def insight_quarantine(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Undecodable insight records with key, partition, offset, reason and the raw value."""
    return _dedupe(decode.rejected_insights(log, with_value=True), log, dedupe)


def score_feed(log: DataFrame, missing: dict | None = None, scores: DataFrame | None = None) -> DataFrame:
    """One row per goal with the match score after it; see :func:`state.live_running_score` for the other arguments."""
    g = score.goals(logframes.enriched_events(log, types=[rules.SHOT]))
    return state.live_running_score(g, log, missing, scores).select(
        "match_id", "partition", "offset", "side", "goals_a", "goals_b", "match_clock", "message")


def score_board(log: DataFrame, r: Rules = DEFAULT) -> DataFrame:
    """Current score per match, for update mode: each batch re-emits the matches it touched.

    Copies matter for goals only.  Other events just show that a match exists, so
    of those one per match and slot is remembered, not every record.
    """
    ev = events.with_defaults(events.typed_events(decode.decode_events(log)))
    goal = F.coalesce(score.is_goal(), F.lit(False))
    slot = F.when(goal, F.col("offset")).otherwise(F.pmod("offset", F.lit(SLOTS)))
    narrow = ev.select("match_id", "partition", goal.alias("goal"), slot.alias("slot"), "type", "subtypes", "team")
    return score.scoreboard(narrow.dropDuplicates(["match_id", "partition", "goal", "slot"]), r=r)


def pressure_actions(log: DataFrame) -> DataFrame:
    return logframes.actions_undeduplicated(log).withColumn("now", clock.ingest_ms(F.col("timestamp")))


def pressure_feed(log: DataFrame, missing: dict | None = None, states: DataFrame | None = None, wall_clock: bool = False) -> DataFrame:
    """Pressure alerts: match_id, partition, offset, team, insight, match_clock; see :func:`state.live_pressure_alerts`."""
    return state.live_pressure_alerts(pressure_actions(log), log, missing, states, wall_clock=wall_clock)


def insight_records(alerts: DataFrame) -> DataFrame:
    """Alerts as insight-log rows: the wire value plus the raw record that caused each."""
    value = encode.insight_json(F.col("match_id"), F.col("team"), F.col("insight"), F.col("match_clock"))
    return alerts.select("match_id", "partition", "offset", "team", "insight", "match_clock",
                         value.alias("value"))


def insight_feed(insight_log: DataFrame) -> DataFrame:
    """Lines of an insight log: offset, match_id, team, insight, match_clock, message.

    Columns naming the raw record behind an insight (``source_partition``,
    ``source_offset``) are carried along when the log has them.
    """
    extra = [c for c in ("source_partition", "source_offset") if c in insight_log.columns]
    dec = decode.with_insight_decoding(insight_log)
    kept = keep_where(dec, ~F.col("null_event") & F.col("reject_reason").isNull())
    return feeds.insight_feed(kept, extra)


# Bits of an insight record's offset that hold the raw record's offset; the raw partition stands above them.
RAW_OFFSET_BITS = 44


def insight_log_rows(records: DataFrame) -> DataFrame:
    """Insight records as rows of a file-backed insight log.

    One partition; the offset is derived from the raw record that caused the
    insight (its partition above its offset), so it is unique, increases with the
    order of each raw partition and is the same when a batch is re-run.  The causing
    record is also kept as ``source_partition`` and ``source_offset``.
    """
    return records.select(
        F.col("match_id").alias("key"), "value", F.lit(0).alias("partition"),
        (F.shiftleft(F.col("partition").cast("long"), RAW_OFFSET_BITS) + F.col("offset")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
