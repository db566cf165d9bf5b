"""Streaming sources and exactly-once sinks on files.

The log sources read a folder (or file) of captured records in the fixed
log schema, as a file-backed stand-in for a Kafka topic; the same queries
run on ``readStream.format("kafka")`` with ``startingOffsets=earliest`` once
key and value are cast to text.

:class:`EpochSink` writes each micro-batch into a folder of its own.  A batch
that is re-run after a failure writes a new attempt, and readers take the last
attempt of every batch: together with the query checkpoint this gives every row
exactly once, and nothing written is ever deleted.
"""

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.schema import LOG


#: Size of the files that one micro-batch takes up; what is left waits for the next one.
BATCH_BYTES = 1 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None, schema=LOG) -> DataFrame:
    """A captured log (key, value, partition, offset, timestamp) read as a stream.

    ``path`` is a folder of Parquet files, or a single Parquet file, which is
    then watched through its folder with a file-name filter.  A backlog is read
    in batches of bounded size, oldest files first.  Subfolders are read too.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_log_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The same log frame from a Kafka topic, read from the earliest record."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "partition", "offset",
                      "timestamp")


def write_batch(batch: DataFrame, path: str, epoch_id: int) -> str:
    """Write one attempt at a micro-batch under ``path``; returns its folder."""
    target = f"{path}/epoch={epoch_id}/attempt={time.time_ns()}"
    batch.write.parquet(target)
    return target


def write_lines_once(lines: DataFrame, path: str, epoch_id: int) -> None:
    """Write the text lines of a micro-batch as ``<path>/epoch=<id>``, unless they are there already.

    They are written beside ``path`` and moved there in one step, so whoever reads the
    folder, with Spark or without, sees all lines of a batch or none, and never twice.
    """
    spark = lines.sparkSession
    target, staged = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (f"{path}/epoch={epoch_id}", f"{path}-staged/{uuid.uuid4().hex}"))
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(target):
        return
    lines.write.text(staged.toString())
    files.mkdirs(target.getParent())
    if not files.rename(staged, target) and not files.exists(target):
        raise OSError(f"cannot move {staged.toString()} to {target.toString()}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every batch's last attempt, with its ``epoch``."""
    rows = spark.read.parquet(path)
    last = rows.groupBy("epoch").agg(F.max("attempt").alias("attempt"))
    return rows.join(last, ["epoch", "attempt"], "left_semi").drop("attempt")


class EpochSink:
    """foreachBatch sink writing the rows of each batch under ``<path>/rows``.

    ``text_column`` is also written as text lines, once, and ``tables`` names further
    tables with the function that makes each from a batch's rows.  All are made
    from the rows as written, so the stream itself runs once for each batch.
    """

    def __init__(self, path: str, text_column: str = None, tables: dict = None):
        self.path = path.rstrip("/")
        self.text_column = text_column
        self.tables = tables or {}

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        target = write_batch(batch, f"{self.path}/rows", epoch_id)
        rows = batch.sparkSession.read.schema(batch.schema).parquet(target)
        if self.text_column:
            write_lines_once(rows.select(self.text_column), f"{self.path}/lines", epoch_id)
        for name, build in self.tables.items():
            write_batch(build(rows), f"{self.path}/{name}", epoch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every row written so far, with its ``epoch``."""
        return read_batches(spark, f"{self.path}/rows")


def start_reader(df: DataFrame, checkpoint: str, sink=None, path: str = None, mode: str = "append", fmt: str = "parquet", **trigger):
    """Start a reader that goes on from ``checkpoint`` and keeps running; returns its query.

    ``trigger`` is what Spark's ``trigger`` takes, such as ``processingTime="10 seconds"``;
    by default a batch begins as soon as there are records.  State is kept on disk
    (RocksDB) unless the session names another store.
    """
    conf = df.sparkSession.conf
    if conf.get(STATE_STORE).endswith(".HDFSBackedStateStoreProvider"):
        conf.set(STATE_STORE, ROCKSDB)
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(**trigger) if trigger else w
    return w.foreachBatch(sink).start() if sink is not None else w.format(fmt).start(path)


def run_available(df: DataFrame, checkpoint: str, **how):
    """Process everything available now, then stop; resumes from ``checkpoint`` on the next run."""
    q = start_reader(df, checkpoint, availableNow=True, **how)
    q.awaitTermination()
    return q


def make_folder(spark: SparkSession, path: str) -> None:
    """A folder that a reader can watch before anything is written there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(folder)
