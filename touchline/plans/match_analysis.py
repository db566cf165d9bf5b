"""Analyses over the raw event log: possessions, threat, true results, and what the pressure rule and late records change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import clock, messages, rules
from touchline.functions.schema import EVENT_FIELDS
from touchline.operators import events, logframes, match_ids, possession, pressure, repair, scan, score, threat
from touchline.operators.logframes import KEY
from touchline.sources import tables
from touchline.sources.workspace import written

#: Settings of the pressure rule that a backtest tries.
WINDOWS_MS = (5_000, 10_000, 20_000, 40_000)
THRESHOLDS = (5, 10, 15, 20)
#: Streaks are counted up to a common multiple of the thresholds, so that one run of the rule serves all of them.
COMMON_STREAK = 60
ACTION = ["match_id", *KEY, "team_name", "in_zone", "now"]


def possession_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Every possession: team, length, passes, players, ground covered, shots and goals."""
    enriched = logframes.enriched_events(tables.raw_log(spark, folder), types=rules.BALL_ACTION_TYPES)
    return possession.possessions(written(possession.possession_actions(enriched), "possession-actions"))


def recover_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's true match id, and what had to be done to find it."""
    return match_ids.recovered_match_ids(tables.raw_log(spark, folder)).select(*KEY, "key", "match_id", "action")


def corrected_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every match's result with its ids repaired, loosely written goals read and each event counted once."""
    repaired = written(repair.repair_records(tables.raw_log(spark, folder)), "repaired-records")
    readable = repaired.where("action in ('kept', 'repaired') and type is not null")
    found = recover_match_ids(spark, folder).where("match_id is not null").select(*KEY, "match_id")
    published = readable.select(*KEY, *EVENT_FIELDS).join(found, KEY)
    different = published.groupBy("match_id", *EVENT_FIELDS).agg(F.count("*").alias("n"))
    goal, home = F.coalesce(score.is_goal(), F.lit(False)), score.side() == "A"
    return different.groupBy("match_id").agg(F.sum("n").alias("published"), F.count("*").alias("events"),
                                             F.count_if(goal & home).alias("goals_a"), F.count_if(goal & ~home).alias("goals_b"))


def player_threat(spark: SparkSession, folder: str) -> DataFrame:
    """How far every player's passes and carries move the ball to places from which goals come."""
    acts = events.ball_actions(logframes.enriched_events(tables.raw_log(spark, folder), types=rules.BALL_ACTION_TYPES))
    return threat.player_threat(written(threat.pitch_actions(acts).dropDuplicates(KEY), "pitch-actions"))


def _actions_with_next_shot(log: DataFrame) -> DataFrame:
    """On-ball actions on the record clock, each with the match's first shot from it on."""
    acts = logframes.clocked_actions(log).select(*ACTION).withColumn("after", F.lit(0))
    shots = logframes.enriched_events(log, types=[rules.SHOT]).where(F.col("type_name") == rules.SHOT)
    shot = F.struct(F.col("team_name").alias("team"), F.coalesce(score.is_goal(), F.lit(False)).alias("goal"))
    shots = shots.select("match_id", *KEY, shot.alias("shot"), F.lit(1).alias("after")).dropDuplicates(KEY)
    moments = written(acts.unionByName(shots, allowMissingColumns=True), "actions-and-shots")
    return scan.next_values(moments, ["match_id"], [*events.LOG_ORDER, "after"], "shot").where("after = 0").drop("after")


def pressure_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """For several windows and thresholds: the alerts, and how many led to a shot or goal of the alerting team."""
    own = F.coalesce(F.col("shot.team") == F.col("team_name"), F.lit(False))
    acts = _actions_with_next_shot(tables.raw_log(spark, folder)).select(
        "match_id", *KEY, "team_name", "in_zone", "now", own.alias("own_shot"), (own & F.col("shot.goal")).alias("own_goal"))
    acts = written(acts, "actions-with-next-shot")
    tried = None
    for window_ms in WINDOWS_MS:
        counted = pressure.fold_pressure(acts, window_ms=window_ms, threshold=COMMON_STREAK).where("in_zone").select(
            F.lit(window_ms).alias("window_ms"), "streak", "own_shot", "own_goal")
        tried = counted if tried is None else tried.union(counted)
    reached = F.filter(F.array(*map(F.lit, THRESHOLDS)), lambda t: F.col("streak") % t == 0)
    found = tried.withColumn("threshold", F.explode(reached)).groupBy("window_ms", "threshold").agg(
        F.count("*").alias("alerts"), F.count_if("own_shot").alias("shots"), F.count_if("own_goal").alias("goals"))
    pairs = spark.createDataFrame([(w, t) for w in WINDOWS_MS for t in THRESHOLDS], "window_ms int, threshold int")
    return pairs.join(found, ["window_ms", "threshold"], "left").na.fill(0)


def late_record_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Score and insight lines that would change, appear or vanish had the records come in the order they were created."""
    log, created = tables.raw_log(spark, folder), clock_order()
    goals = score.goals(logframes.enriched_events(log, types=[rules.SHOT])).select(
        "match_id", *KEY, "side", "match_clock", F.unix_micros("timestamp").alias("created")).dropDuplicates(KEY)
    acts = logframes.actions(log).select("match_id", *KEY, "team_name", "in_zone", clock.ingest_ms(F.col("timestamp")).alias("now"), "match_clock",
                                         F.unix_micros("timestamp").alias("created"))
    goals, acts = written(goals, "goals"), written(acts, "actions")

    def lines(**how):
        insight = messages.insight_line(*(F.col(c) for c in ("match_id", "match_clock", "insight", "team")))
        alerts = pressure.alerts(pressure.fold_pressure(acts, **how)).withColumn("message", insight)
        scored = score.running_score(goals, **how)
        return scored.select(F.lit("score").alias("sink"), *KEY, "match_id", "message").union(alerts.select(F.lit("insight"), *KEY, "match_id", "message"))
    both = lines().withColumnRenamed("message", "printed").join(
        lines(**created).withColumnRenamed("message", "corrected"), ["sink", *KEY, "match_id"], "full")
    return both.where(~F.col("printed").eqNullSafe(F.col("corrected"))).select("sink", *KEY, "match_id", "printed", "corrected")


def clock_order() -> dict:
    """How the ordered operators go through records by creation time, in blocks of an hour."""
    return {"order": ("created", *events.LOG_ORDER), "block_rows": match_ids.HOUR}
