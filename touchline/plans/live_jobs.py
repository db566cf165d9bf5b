"""The live readers run over a tables folder's logs read as streams.

Each function starts its query (or queries) with an ``availableNow``
trigger, so it processes everything the source holds and stops; it returns
what the sink holds.  Checkpoints, rows and text lines lie in the folder
``work``.  Called again with the same folder, a job resumes where it stopped;
without one it starts from the beginning in a fresh folder.  The feeds write
records that they cannot read to ``quarantine`` in that folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.schema import LOG
from touchline.functions.sizing import broadcast_if_small
from touchline.operators import readers
from touchline.sources import tables, workspace
from touchline.streaming import jobs
from touchline.streaming.offsets import missing_offsets
from touchline.streaming.documents import DocumentIngest, delivery_stream
from touchline.streaming.sinks import EpochSink, log_stream, make_folder, run_available, start_reader

FEED_COLS = ["match_id", "partition", "offset", "team", "match_clock", "message"]


def _raw_stream(spark, folder):
    return log_stream(spark, tables.table_path(folder, "raw_log"))


def _missing(spark, folder):
    """The offsets that the raw log lacks as it stands, so that readers wait for all others and for no more."""
    return missing_offsets(spark.read.schema(LOG).parquet(tables.table_path(folder, "raw_log")))


def _insight_stream(spark, folder):
    return log_stream(spark, tables.table_path(folder, "insight_log"))


def _run(spark, name, df, work=None, mode="append", text_column=None, keep_epoch=False, outputs=None, rejected=None):
    work = work or workspace.fresh_dir(spark, name)
    sink = EpochSink(f"{work}/sink", text_column, outputs)
    run_available(df, f"{work}/checkpoint", sink=sink, mode=mode)
    if rejected is not None:
        run_available(rejected, f"{work}/checkpoint-quarantine", sink=EpochSink(f"{work}/quarantine"))
    rows = sink.read(spark)
    return rows if keep_epoch else rows.drop("epoch")


def shot_alert_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Shot alert lines from the raw log read as a stream (text lines written beside the rows)."""
    return _run(spark, "shot-alerts", jobs.shot_feed(_raw_stream(spark, folder)), work, text_column="message",
                rejected=jobs.quarantine(_raw_stream(spark, folder)))


def card_alert_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Card warning lines from the raw log read as a stream."""
    return _run(spark, "card-alerts", jobs.card_feed(_raw_stream(spark, folder)), work, text_column="message",
                rejected=jobs.quarantine(_raw_stream(spark, folder)))


def stream_pass_commentary(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Live pass commentary lines."""
    return _run(spark, "pass-commentary", jobs.pass_feed(_raw_stream(spark, folder)), work, text_column="message",
                rejected=jobs.quarantine(_raw_stream(spark, folder)))


def stream_rejected_records(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Quarantine of undecodable raw records, written as the log streams in."""
    return _run(spark, "quarantine", jobs.quarantine(_raw_stream(spark, folder)), work)


def score_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Score after each goal with per-match state kept across batches."""
    return _run(spark, "score", jobs.score_feed(_raw_stream(spark, folder), _missing(spark, folder)), work, text_column="message",
                rejected=jobs.quarantine(_raw_stream(spark, folder)))


def stream_scoreboard(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Live board in update mode; the last update of each match is its current score."""
    rows = _run(spark, "scoreboard", jobs.score_board(_raw_stream(spark, folder)), work, mode="update", keep_epoch=True)
    last = F.struct("epoch")
    return rows.groupBy("match_id").agg(*[F.max_by(c, last).alias(c) for c in
                                          ("team_a", "goals_a", "goals_b", "team_b")])


def pressure_detection_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Live pressure detector; each alert is published as an insight record.

    The records also stand in ``sink/insight-log``, in the shape of an insight log.
    """
    found = jobs.insight_records(jobs.pressure_feed(_raw_stream(spark, folder), _missing(spark, folder)))
    return _run(spark, "pressure-detector", found, work, outputs={"insight-log": jobs.insight_log_rows},
                rejected=jobs.quarantine(_raw_stream(spark, folder)))


def stream_pressure_alerts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Live pressure alerts with per-match state carried across batches, also written as an insight log."""
    return _run(spark, "pressure-alerts", jobs.pressure_feed(_raw_stream(spark, folder), _missing(spark, folder)), work,
                outputs={"insight-log": lambda alerts: jobs.insight_log_rows(jobs.insight_records(alerts))})


def pressure_alerts_wall_clock(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Pressure alerts timed on the reader's own clock as each record is applied."""
    return _run(spark, "pressure-wall", jobs.pressure_feed(_raw_stream(spark, folder), wall_clock=True), work)


def insight_feed_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Insight lines from the insight log read as a stream."""
    stream = _insight_stream(spark, folder)
    return _run(spark, "insight-feed", jobs.insight_feed(stream), work, text_column="message",
                rejected=jobs.insight_quarantine(stream))


def stream_rejected_insights(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Quarantine of undecodable insight records, written as the insight log streams in."""
    return _run(spark, "insight-quarantine", jobs.insight_quarantine(_insight_stream(spark, folder)), work)


def stream_shot_alerts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Shot alerts as rows and as text lines, appended once."""
    return _run(spark, "stream-shots", jobs.shot_feed(_raw_stream(spark, folder)), work, text_column="message")


def stream_card_alerts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Card warnings as rows and as text lines, appended once."""
    return _run(spark, "stream-cards", jobs.card_feed(_raw_stream(spark, folder)), work, text_column="message")


def stream_running_score(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Goal feed with per-match score state, as rows and as text lines."""
    return _run(spark, "stream-score", jobs.score_feed(_raw_stream(spark, folder), _missing(spark, folder)), work, text_column="message")


def stream_insight_feed(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Insight lines from the insight log, as rows and as text lines."""
    stream = _insight_stream(spark, folder)
    return _run(spark, "stream-insights", jobs.insight_feed(stream), work, text_column="message")


def _insight_log_schema():
    return T.StructType(LOG.fields + [T.StructField("source_partition", T.IntegerType()),
                                      T.StructField("source_offset", T.LongType())])


def start_readers(log: DataFrame, work: str, missing: dict | None = None, **trigger) -> dict[str, StreamingQuery]:
    """Start the system's readers of an event log side by side; returns their queries by name.

    ``log`` is a stream from files or from Kafka.  The shot, card and score readers write
    rows and text lines, ``quarantine`` keeps unreadable records, and the detector writes
    an insight log, which the insight reader follows.  Each lies in a folder of its own under
    ``work`` with a checkpoint, so each can stop, fail and start again without the others.
    ``missing`` is needed for files in any order (see ``streaming.state.InLogOrder``).
    They keep running unless ``trigger`` says otherwise.
    """
    spark = log.sparkSession
    feeds = {"shot": jobs.shot_feed(log), "card": jobs.card_feed(log), "score": jobs.score_feed(log, missing), "quarantine": jobs.quarantine(log)}
    running = {name: start_reader(df, f"{work}/checkpoint-{name}", sink=EpochSink(f"{work}/{name}", None if name == "quarantine" else "message"), **trigger)
               for name, df in feeds.items()}
    detector = jobs.insight_log_rows(jobs.insight_records(jobs.pressure_feed(log, missing)))
    make_folder(spark, f"{work}/insight-log")
    running["detector"] = start_reader(detector, f"{work}/checkpoint-detector", path=f"{work}/insight-log", **trigger)
    if "availableNow" in trigger:  # what is available to the insight reader is what the detector writes now
        running["detector"].awaitTermination()
    insights = log_stream(spark, f"{work}/insight-log", schema=_insight_log_schema())
    running["insight"] = start_reader(jobs.insight_feed(insights), f"{work}/checkpoint-insight", sink=EpochSink(f"{work}/insight", "message"), **trigger)
    return running


def printed_lines(spark: SparkSession, work: str) -> DataFrame:
    """Every line that the readers under ``work`` have printed: sink, match_id, partition and offset of the raw record, message."""
    lines = spark.createDataFrame([], "sink string, match_id string, partition int, offset long, message string")
    for name in ("shot", "card", "score", "insight"):
        rows = tables.read_if_present(lambda: EpochSink(f"{work}/{name}").read(spark))
        if rows is not None:
            place = ["source_partition", "source_offset"] if name == "insight" else ["partition", "offset"]
            lines = lines.union(rows.select(F.lit(name), "match_id", *place, "message"))
    return lines


def stream_detector_to_feed(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Live detector writing an insight log, chained to a live reader printing its lines."""
    work = work or workspace.fresh_dir(spark, "detector-feed")
    detector = jobs.insight_log_rows(jobs.insight_records(jobs.pressure_feed(_raw_stream(spark, folder), _missing(spark, folder))))
    run_available(detector, f"{work}/checkpoint-detector", path=f"{work}/insight-log")
    insights = log_stream(spark, f"{work}/insight-log", schema=_insight_log_schema())
    sink = EpochSink(f"{work}/insight-lines", "message")
    run_available(jobs.insight_feed(insights), f"{work}/checkpoint-insight-reader", sink=sink)
    return sink.read(spark).select("match_id", F.col("source_partition").alias("partition"),
                                   F.col("source_offset").alias("offset"), "team", "match_clock", "message")


def monitoring_system(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The whole system over what the raw log holds now: every line of its readers, tagged by sink."""
    work = work or workspace.fresh_dir(spark, "system")
    for query in start_readers(_raw_stream(spark, folder), work, _missing(spark, folder), availableNow=True).values():
        query.awaitTermination()
    return printed_lines(spark, work)


def live_match_day(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Match documents are published to an event log as they arrive, while all readers follow it.

    Returns every line printed, with the event that caused it.  The log numbers its
    records without gaps, so the readers wait for whatever is not there yet.
    Called again with the same folder, each part goes on where it stopped.
    """
    work = work or workspace.fresh_dir(spark, "match-day")
    published = DocumentIngest(f"{work}/documents")
    make_folder(spark, f"{published.path}/log")
    readers = start_readers(log_stream(spark, f"{published.path}/log"), work, missing={})
    try:
        run_available(delivery_stream(spark, tables.table_path(folder, "match_files")), f"{work}/checkpoint-documents", sink=published)
        for name in ("shot", "card", "score", "quarantine", "detector", "insight"):  # the insight reader follows the detector
            readers[name].processAllAvailable()
    finally:
        for query in readers.values():
            query.stop()
    caused_by = published.log(spark).select("partition", "offset", "file_name", "modified_at", "seq")
    return printed_lines(spark, work).join(caused_by, ["partition", "offset"]).select("sink", "file_name", "modified_at", "seq", "match_id", "message")


def score_after_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A score reader stopped at its committed positions and restarted from its checkpoint.

    The raw log is delivered in two parts: the records before the
    'score-reader' positions, then the rest.  The reader runs over the first
    part, stops, and resumes from its checkpoint over the second; its goals
    must equal one uninterrupted run.  ``resumed`` marks goals read after the
    restart.
    """
    work = workspace.fresh_dir(spark, "score-restart")
    log = tables.raw_log(spark, folder)
    pos = broadcast_if_small(readers.positions(tables.reader_commits(spark, folder)).filter(
        (F.col("group_id") == "score-reader") & (F.col("topic") == "events-raw")).select("partition", "position"))
    marked = log.join(pos, "partition", "left").withColumn(
        "_after", F.col("position").isNull() | (F.col("offset") >= F.col("position")))
    source = f"{work}/source"
    sink = EpochSink(f"{work}/sink", "message")
    for after in (False, True):
        marked.filter(F.col("_after") == after).drop("position", "_after").write.mode("append").parquet(source)
        missing = missing_offsets(spark.read.parquet(source))
        run_available(jobs.score_feed(log_stream(spark, source), missing), f"{work}/checkpoint", sink=sink)
    goals = sink.read(spark)
    return goals.join(pos, "partition", "left").select(
        "match_id", "partition", "offset", "goals_a", "goals_b",
        (F.col("position").isNull() | (F.col("offset") >= F.col("position"))).alias("resumed"))


def stream_ingest_documents(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Publish the delivered match documents to an event log as a stream and return the published events."""
    work = work or workspace.fresh_dir(spark, "document-ingest")
    sink = DocumentIngest(f"{work}/out")
    run_available(delivery_stream(spark, tables.table_path(folder, "match_files")), f"{work}/checkpoint", sink=sink)
    return sink.events(spark)
