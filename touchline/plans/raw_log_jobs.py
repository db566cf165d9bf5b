"""Batch jobs over the raw event log of a tables folder.

Every job reads the whole ``raw_log`` table; copies of a captured record
count once, while retries under new offsets count again, as the log holds
them.  Within a match, records are ordered by offset, then partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import clock, rules
from touchline.functions.rules import DEFAULT
from touchline.operators import decode, encode, events, feeds, logframes, pressure, repair, scan, score
from touchline.sources import log_writer, tables, workspace

KEY = logframes.KEY
ORDER = events.LOG_ORDER


def _log(spark, folder):
    return tables.raw_log(spark, folder)


def decode_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record as a typed event; null events kept, undecodable records left out."""
    return decode.decode_events(_log(spark, folder)).dropDuplicates(KEY)


def rejected_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records the event decoder rejects, with the reason."""
    return decode.rejected_events(_log(spark, folder)).dropDuplicates(KEY)


def encode_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events written back as keyed records in the strict wire shape."""
    return encode.encode_events(decode_raw_events(spark, folder))


def typed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events that carry a type."""
    return events.typed_events(decode_raw_events(spark, folder))


def events_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events with match ids and team fields after the stand-ins for missing values."""
    ev = events.with_defaults(events.typed_events(decode.decode_events(_log(spark, folder))))
    return ev.select("partition", "offset", "match_id", "alert_match_id", "team_name", "team_id",
                     "type_name").dropDuplicates(KEY)


def match_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Match clock text of every decoded, non-null event."""
    ev = decode.decode_events(_log(spark, folder)).filter(F.col("index").isNotNull())
    return ev.select("partition", "offset", clock.event_clock(F.col("end")).alias("match_clock")) \
        .dropDuplicates(KEY)


def shot_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert line per distinct SHOT record."""
    return feeds.shot_alerts(logframes.enriched_events(_log(spark, folder), types=[rules.SHOT])).dropDuplicates(KEY)


def card_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One warning line per distinct CARD record."""
    return feeds.card_alerts(logframes.enriched_events(_log(spark, folder), types=[rules.CARD])).dropDuplicates(KEY)


def pass_commentary(spark: SparkSession, folder: str) -> DataFrame:
    """One commentary line per distinct PASS record."""
    return feeds.pass_commentary(logframes.enriched_events(_log(spark, folder), types=[rules.PASS])).dropDuplicates(KEY)


def goals(spark: SparkSession, folder: str) -> DataFrame:
    """Every goal with the side it counts for."""
    g = score.goals(logframes.enriched_events(_log(spark, folder), types=[rules.SHOT]))
    return g.select("match_id", "partition", "offset", "side", "match_clock").dropDuplicates(KEY)


def scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Current score of every match with a typed event, 0-0 included."""
    ev = events.with_defaults(events.typed_events(decode.decode_events(_log(spark, folder))))
    narrow = ev.select("match_id", "partition", "offset", "type", "subtypes", "team").dropDuplicates(KEY)
    return score.scoreboard(narrow)


def running_score(spark: SparkSession, folder: str) -> DataFrame:
    """One row per goal with the match score right after it."""
    g = workspace.written(goals(spark, folder), "goals")
    out = score.running_score(g)
    return out.select("match_id", "partition", "offset", "side", "goals_a", "goals_b", "match_clock", "message")


def ball_actions(spark: SparkSession, folder: str) -> DataFrame:
    """On-ball actions the pressure rule sees."""
    return logframes.actions(_log(spark, folder)).select(
        "match_id", "partition", "offset", "timestamp", "team_name", "type_name", "period", "x")


def attack_zone_actions(spark: SparkSession, folder: str) -> DataFrame:
    """On-ball actions marked in or out of the acting team's attacking third."""
    return logframes.actions(_log(spark, folder)).select(
        "match_id", "partition", "offset", "team_name", "period", "x", "in_zone")


def pressure_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The record, replay and match clocks of every on-ball action."""
    log = _log(spark, folder)
    acts = logframes.actions(log)
    pos = logframes.record_positions(log)
    joined = acts.join(pos, ["match_id", "partition", "offset"])
    return joined.select(
        "match_id", "partition", "offset", "pos",
        clock.ingest_ms(F.col("timestamp")).alias("ingest_ms"),
        (F.col("pos") * F.lit(DEFAULT.replay_step_ms)).alias("replay_ms"),
        clock.match_ms(F.struct(F.col("start_time").alias("time"))).alias("match_ms"))


def _folded(log, source="ingest", expire=True):
    # Copies are dropped inside the fold's first shuffle (replay positions
    # need distinct records before their join).
    acts = workspace.written(logframes.clocked_actions(log, source, distinct=False).select(
        "match_id", "partition", "offset", "team_name", "in_zone", "now", "match_clock"), "actions")
    if expire:
        return pressure.fold_pressure(acts, distinct_on=KEY)
    return pressure.fold_pressure_no_expiry(acts, distinct_on=KEY)


def pressure_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every in-zone action with its pressure window's anchor, on the record clock."""
    return pressure.windows(_folded(_log(spark, folder)))


def pressure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every on-ball action with the pressure streak it leaves, on the record clock."""
    return pressure.streaks(_folded(_log(spark, folder)))


def pressure_alerts_ingest_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure alerts with the 10 s window timed on record timestamps."""
    return pressure.alerts(_folded(_log(spark, folder), "ingest"))


def pressure_alerts_replay_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure alerts with the window timed as a 23 ms-per-record replay."""
    return pressure.alerts(_folded(_log(spark, folder), "replay"))


def pressure_alerts_match_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure alerts with the window timed on each action's match time."""
    return pressure.alerts(_folded(_log(spark, folder), "match"))


def pressure_alerts_no_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure alerts with window expiry turned off."""
    return pressure.alerts(_folded(_log(spark, folder), "ingest", expire=False))


def pressure_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each match's detector state after the whole log, on the record clock."""
    return pressure.state(_folded(_log(spark, folder)))


def pressure_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per match and team on the record clock, with first and last clock."""
    return pressure.alert_counts(pressure_alerts_ingest_clock(spark, folder))


def team_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per match and team: events, passes, shots, goals, cards, on-ball, in-zone and alerts.

    The log is decoded once, into a table that the counts and the pressure fold read.
    """
    ev = logframes.enriched_events(_log(spark, folder))
    tname = F.col("type.name")
    ball = F.coalesce(events.is_ball_action(), F.lit(False))
    zone = ball & events.in_attack_zone(F.col("team_name"), F.col("period"), F.col("start.x"))
    narrow = workspace.written(ev.select("match_id", "team_name", "partition", "offset", "match_clock",
                       clock.ingest_ms(F.col("timestamp")).alias("now"),
                       (tname == "PASS").alias("is_pass"), (tname == "SHOT").alias("is_shot"),
                       F.coalesce(score.is_goal(), F.lit(False)).alias("is_goal"),
                       (tname == "CARD").alias("is_card"), ball.alias("is_ball"),
                       zone.alias("in_zone")).dropDuplicates(KEY), "match-events")
    counts = narrow.groupBy("match_id", "team_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_pass").alias("passes"),
        F.count_if("is_shot").alias("shots"), F.count_if("is_goal").alias("goals"),
        F.count_if("is_card").alias("cards"), F.count_if("is_ball").alias("on_ball"),
        F.count_if("in_zone").alias("in_zone"))
    acts = narrow.filter(F.col("is_ball")).select("match_id", "partition", "offset", "team_name", "in_zone",
                                                  "now", "match_clock")
    alerts = pressure.alerts(pressure.fold_pressure(acts)).groupBy("match_id", F.col("team").alias("team_name")) \
        .agg(F.count(F.lit(1)).alias("alerts"))
    return counts.join(alerts, ["match_id", "team_name"], "left").select(
        "match_id", "team_name", "events", "passes", "shots", "goals", "cards", "on_ball", "in_zone",
        F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"))


def pass_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each player passed to each team-mate, per match and team."""
    ev = logframes.enriched_events(_log(spark, folder), types=[rules.PASS])
    ev2 = ev.filter(F.col("type.name") == "PASS").select(
        "match_id", "team_name", "partition", "offset",
        F.coalesce(F.col("from.name"), F.lit(DEFAULT.unknown_name)).alias("passer"),
        F.coalesce(F.col("to.name"), F.lit(DEFAULT.unknown_name)).alias("receiver")).dropDuplicates(KEY)
    return ev2.groupBy("match_id", "team_name", "passer", "receiver").agg(F.count(F.lit(1)).alias("passes"))


def log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per log partition: rows, distinct records, copies, null keys, null events, rejections, retries."""
    log = _log(spark, folder)
    rows = log.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    records = decode.distinct_records(log)
    checked = decode.with_event_decoding(records).select(
        "partition", "key", "value", "timestamp", "null_event", "reject_reason")
    per = checked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("null_event")).alias("null_events"),
        F.count_if(F.col("reject_reason") == "malformed").alias("malformed"),
        F.count_if(F.col("reject_reason").isin("unknown_field", "wrong_shape")).alias("invalid"))
    retried = (records.groupBy("partition", "key", "value", "timestamp").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("partition").agg(F.sum(F.col("n") - 1).alias("retried")))
    return (rows.join(per, "partition").join(retried, "partition")
            .select("partition", "rows", "records", (F.col("rows") - F.col("records")).alias("repeated"),
                    "null_keys", "null_events", "malformed", "invalid", F.col("retried").cast("long")))


def write_raw_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the distinct captured records as a clean keyed log and read it back.

    The log lies in ``target``, a fresh folder if not given.  Run again there, after
    a stop or when more was captured, the job adds the records that are missing.
    """
    target = target or f"{workspace.fresh_dir(spark, 'raw-log')}/log"
    log_writer.append_records(spark, log_writer.raw_records(_log(spark, folder)), target)
    return log_writer.read_log(spark, target)


def pressure_hot_match(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure alerts, on the record clock, over a log that one match fills for the most part.

    Such a match is scanned in blocks and folded in runs, so it is spread over many tasks.
    """
    return pressure.alerts(_folded(tables.read_table(spark, folder, "long_match_log")))


def pressure_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What each pressure alert led to: the next shot of the match, who took it and whether it was a goal."""
    shots = logframes.enriched_events(_log(spark, folder), types=[rules.SHOT]).filter(F.col("type.name") == rules.SHOT)
    shot = F.struct(F.col("partition").alias("shot_partition"), F.col("offset").alias("shot_offset"),
                    F.col("team_name").alias("shot_team"), score.is_goal().alias("goal"))
    alerts = pressure_alerts_ingest_clock(spark, folder).drop("insight").withColumn("after", F.lit(0))
    # An alerting shot is its own outcome: at one position the alert stands before the shot.
    moments = alerts.unionByName(shots.select("match_id", "partition", "offset", shot.alias("shot"), F.lit(1).alias("after"))
                                 .dropDuplicates(KEY), allowMissingColumns=True)
    led_to = scan.next_values(workspace.written(moments, "alerts-and-shots"), ["match_id"], ORDER + ["after"], "shot")
    return led_to.where("after = 0").select(
        "match_id", "partition", "offset", "team", "match_clock", "shot.shot_partition", "shot.shot_offset",
        "shot.shot_team", (F.col("shot.shot_team") == F.col("team")).alias("by_team"), "shot.goal")


def repair_raw_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the log without producer retries and with loosely written events repaired.

    Returns what was done with each record.  ``target`` (a fresh folder if not
    given) gets ``records``, these rows; ``log``, the rebuilt log in the strict
    wire shape, in log order; and ``quarantine``, the unreadable values with the reason.
    """
    target = target or workspace.fresh_dir(spark, "repaired-log")
    repair.repair_records(_log(spark, folder)).write.parquet(f"{target}/records")
    records = spark.read.parquet(f"{target}/records")
    clean = records.where("action in ('kept', 'repaired')")
    clean.select("key", encode.event_value().alias("value"), *KEY, "timestamp") \
        .repartitionByRange(*KEY).sortWithinPartitions(*KEY).write.parquet(f"{target}/log")
    records.where("action = 'quarantined'").select("key", *KEY, "value", "reason").write.parquet(f"{target}/quarantine")
    return records.drop("timestamp", "value", "reason")
