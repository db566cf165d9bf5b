"""Batch jobs over the delivered match documents of a tables folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import messages
from touchline.functions.rules import DEFAULT
from touchline.operators import documents, encode, events, pressure, score
from touchline.plans import raw_log_jobs
from touchline.sources import log_writer, tables, workspace
from touchline.sources.event_tables import DocumentEventsTable

DOC_KEYS = ["file_name", "match_id"]
DOC_ORDER = ["seq"]


def _files(spark, folder):
    return tables.match_files(spark, folder)


def read_match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered document unnested into one row per event, in file order."""
    return documents.read_documents(_files(spark, folder))


def normalize_document_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every loadable delivery in the fixed nine-member shape."""
    return documents.normalize_documents(_files(spark, folder))


def rejected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that cannot be loaded, with the reason."""
    return documents.rejected_documents(_files(spark, folder))


def upsert_match_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The match-events table after merging every delivery into a persistent table.

    The table lies in ``target``, a fresh folder if not given, and goes on from what
    is there; a re-delivered file replaces all earlier events of that file.
    """
    table = DocumentEventsTable(target or workspace.fresh_dir(spark, "match-events"))
    table.merge(documents.delivered_rows(_files(spark, folder)))
    return table.read(spark)


def ingest_match_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the events of each file's latest delivery to a raw event log, keyed by match, in file order.

    ``target`` (a fresh folder if not given) gets the records in ``log`` and the
    deliveries that cannot be loaded, with the reason, in ``rejected``.  A run into
    a folder that already has a log adds only deliveries that are not in it; the
    result is what the latest deliveries hold, as the log keeps the earlier ones too.
    """
    target = target or workspace.fresh_dir(spark, "match-documents")
    latest = documents.latest_deliveries(_files(spark, folder))
    records = documents.normalize_documents(latest).select(
        F.col("match_id").alias("key"), encode.event_json().alias("value"), F.col("modified_at").alias("timestamp"),
        "seq", "file_name", "modified_at")
    log_writer.append_records(spark, records, f"{target}/log", source=("seq", "file_name", "modified_at"))
    rejected = documents.rejected_documents(latest)
    listed = tables.read_if_present(lambda: spark.read.parquet(f"{target}/rejected"))
    if listed is not None:
        rejected = rejected.join(listed, documents.DELIVERY, "left_anti")
    rejected.write.mode("append").parquet(f"{target}/rejected")
    current = spark.read.parquet(f"{target}/log").join(latest.select(*documents.DELIVERY), documents.DELIVERY, "left_semi")
    return current.select(F.col("key").alias("match_id"), "seq", F.col("value").alias("event"))


def _current(spark, folder):
    ev = documents.current_events(_files(spark, folder)).withColumnRenamed("match_id", "key")
    return events.with_match_clock(events.with_defaults(ev))


def document_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Final score of every loaded document with a typed event."""
    ev = events.typed_events(_current(spark, folder))
    return score.scoreboard(ev, keys=DOC_KEYS)


def document_running_score(spark: SparkSession, folder: str) -> DataFrame:
    """One row per goal of the loaded documents, with the score after it."""
    g = score.goals(events.typed_events(_current(spark, folder)))
    out = score.running_score(g, keys=DOC_KEYS, order=DOC_ORDER)
    return out.select("file_name", "match_id", "seq", "side", "goals_a", "goals_b", "match_clock", "message")


def document_shot_card_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Shot and card alert lines of the loaded documents."""
    ev = _current(spark, folder)
    tname = F.col("type.name")
    team = F.col("team_name")
    kind = F.when(tname == "SHOT", F.lit("shot")).when(tname == "CARD", F.lit("card"))
    message = F.when(tname == "SHOT", messages.shot_line(F.col("match_id"), F.col("match_clock"), team)) \
        .otherwise(messages.card_line(F.col("match_id"), F.col("match_clock"), team))
    return ev.filter(tname.isin("SHOT", "CARD")).select(
        "file_name", "seq", kind.alias("kind"), "match_id", team.alias("team"), "match_clock",
        message.alias("message"))


def document_pressure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure alerts of the loaded documents on the replay clock (23 ms per event)."""
    ev = events.ball_actions(_current(spark, folder))
    acts = events.with_attack_zone(ev.select(
        "file_name", "match_id", "seq", "team_name", "period", F.col("start.x").alias("x"), "match_clock",
        (F.col("seq") * F.lit(DEFAULT.replay_step_ms)).alias("now")))
    folded = pressure.fold_pressure(acts, keys=DOC_KEYS, order=DOC_ORDER)
    return pressure.alerts(folded, keys=DOC_KEYS, ids=DOC_ORDER)


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded document's final score beside the raw log's board for the same match id.

    status is 'same' when both sources agree, 'differs' when they disagree,
    'document_only' or 'log_only' when one source lacks the match.  Both
    sides are per-match aggregates, so the join is between small tables.
    """
    docs = document_scoreboard(spark, folder).select(
        "file_name", "match_id", F.col("goals_a").alias("document_goals_a"),
        F.col("goals_b").alias("document_goals_b"))
    board = raw_log_jobs.scoreboard(spark, folder).select(
        "match_id", F.col("goals_a").alias("log_goals_a"), F.col("goals_b").alias("log_goals_b"))
    joined = docs.join(board, "match_id", "full_outer")
    status = (F.when(F.col("file_name").isNull(), F.lit("log_only"))
              .when(F.col("log_goals_a").isNull(), F.lit("document_only"))
              .when((F.col("document_goals_a") == F.col("log_goals_a"))
                    & (F.col("document_goals_b") == F.col("log_goals_b")), F.lit("same"))
              .otherwise(F.lit("differs")))
    return joined.select("match_id", "file_name", "document_goals_a", "document_goals_b", "log_goals_a",
                         "log_goals_b", status.alias("status"))
