"""Starting the log readers again where they stopped, from their committed positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import clock, messages, rules
from touchline.functions.rows import keep_where
from touchline.functions.sizing import broadcast_if_small
from touchline.operators import decode, encode, events, feeds, pressure, readers, score
from touchline.sources import tables, workspace

KEY = ["partition", "offset"]
LINE = ["group_id", "topic", "partition", "offset", "match_id", "message"]


def _read_once(raw: DataFrame) -> DataFrame:
    """What the readers of the raw log need of it, decoded once and written for all of them.

    Shots, cards and on-ball actions with ``in_zone`` and the clock ``now`` (both null for
    other events), and the records that cannot be read, with their value and ``reason``.
    """
    ev = events.with_match_clock(events.with_defaults(decode.with_event_decoding(raw)))
    unreadable, ball = F.col("reject_reason").isNotNull(), F.coalesce(events.is_ball_action(), F.lit(False))
    narrow = ev.select(
        "key", *KEY, "type", "subtypes", "team", "match_id", "alert_match_id", "team_name", "match_clock",
        F.when(ball, events.in_attack_zone(F.col("team_name"), F.col("period"), F.col("start.x"))).alias("in_zone"),
        F.when(ball, clock.ingest_ms(F.col("timestamp"))).alias("now"),
        F.col("reject_reason").alias("reason"), F.when(unreadable, F.col("value")).alias("value"))
    used = F.col("reason").isNotNull() | F.col("in_zone").isNotNull() | F.col("type.name").isin(rules.SHOT, rules.CARD)
    return workspace.written(keep_where(narrow, used), "readable-records")


def _all_lines(raw_events: DataFrame, insight_log: DataFrame) -> DataFrame:
    """Every line of an uninterrupted run of each reader."""
    goals = score.goals(raw_events).select("match_id", *KEY, "side", "match_clock").dropDuplicates(KEY)
    actions = raw_events.where("in_zone is not null").select("match_id", *KEY, "team_name", "in_zone", "now", "match_clock")
    alerts = pressure.alerts(pressure.fold_pressure(actions, distinct_on=KEY))
    insight = messages.insight_line(*[F.col(c) for c in ("match_id", "match_clock", "insight", "team")])
    insights = decode.decode_insights(insight_log).dropDuplicates(KEY)
    by_reader = [
        ("score-reader", "events-raw", score.running_score(goals)),
        ("shot-reader", "events-raw", feeds.shot_alerts(raw_events).dropDuplicates(KEY)),
        ("card-reader", "events-raw", feeds.card_alerts(raw_events).dropDuplicates(KEY)),
        ("pressure-detector", "events-raw", alerts.withColumn("message", insight)),
        ("insight-reader", "insights", feeds.insight_feed(insights, ["partition"])),
    ]
    lines = None
    for group, topic, rows in by_reader:
        rows = rows.withColumns({"group_id": F.lit(group), "topic": F.lit(topic)})
        lines = rows if lines is None else lines.unionByName(rows, allowMissingColumns=True)
    return lines


def resume_readers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The lines that each of the five readers still has to print after its last stop.

    Scores and streaks count the records before the stop too.  ``target`` (a fresh
    folder if not given) gets ``lines``, these rows, one folder for each reader;
    ``feeds``, their text; ``insights``, the detector's records for the insight log;
    ``quarantine``, unreadable records of both logs; and ``positions``, where each reader stands now.
    """
    target = target or workspace.fresh_dir(spark, "resumed-readers")
    raw, insights = tables.raw_log(spark, folder), tables.insight_log(spark, folder)
    # The logs may grow meanwhile: their ends are fixed first, and each reader reads up to them and no further.
    ends = raw.withColumn("topic", F.lit("events-raw")).unionByName(insights.withColumn("topic", F.lit("insights"))) \
        .groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    ends = F.broadcast(spark.createDataFrame(ends.collect(), ends.schema))

    def up_to_ends(rows):
        return rows.join(ends, ["topic", "partition"]).where(F.col("offset") < F.col("committed_offset")).drop("committed_offset")
    positions = readers.positions(tables.reader_commits(spark, folder)).select("group_id", "topic", "partition", "position")
    records = _read_once(raw)
    lines = up_to_ends(_all_lines(records.where("reason is null"), insights)).join(broadcast_if_small(positions), ["group_id", "topic", "partition"], "left")
    unread = lines.where("position is null or offset >= position")
    unread.select(*LINE, "team", "insight", "match_clock").write.partitionBy("group_id").parquet(f"{target}/lines")
    printed = spark.read.parquet(f"{target}/lines")
    printed.select("group_id", "message").write.partitionBy("group_id").text(f"{target}/feeds")
    insight = encode.insight_json(*[F.col(c) for c in ("match_id", "team", "insight", "match_clock")])
    printed.where("group_id = 'pressure-detector'").select(
        F.col("match_id").alias("key"), insight.alias("value"), "partition", "offset").write.parquet(f"{target}/insights")

    rejected = records.where("reason is not null").select("key", *KEY, "reason", "value")
    up_to_ends(rejected.withColumn("topic", F.lit("events-raw")).unionByName(
        decode.rejected_insights(insights, with_value=True).withColumn("topic", F.lit("insights")))) \
        .dropDuplicates(["topic", "partition", "offset"]).write.parquet(f"{target}/quarantine")
    groups = spark.createDataFrame([(g, "events-raw") for g in ("score-reader", "shot-reader", "card-reader", "pressure-detector")]
                                   + [("insight-reader", "insights")], "group_id string, topic string")
    ends.join(groups, "topic").withColumn("committed_at", F.current_timestamp()).write.parquet(f"{target}/positions")
    return printed.select("group_id", "partition", "offset", "match_id", "message")
