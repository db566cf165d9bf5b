"""Publishing match documents to the raw event log as deliveries arrive.

Two sources feed the same ingest:

* :func:`delivery_stream` reads delivery records (file_name, body,
  modified_at) landed as Parquet, which keeps each delivery's exact
  modification time;
* :func:`file_stream` reads whole document files as they land in a folder,
  taking the name and modification time from the file itself.

:class:`DocumentIngest` is a foreachBatch sink: every delivery of a batch is
normalised as a whole.  Accepted ones are appended to a log, one after the other,
keyed by match and in file order; rejected ones go to a quarantine with the reason.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.rules import DEFAULT
from touchline.functions.schema import MATCH_FILES
from touchline.operators import documents, encode
from touchline.sources import log_writer
from touchline.sources.tables import read_if_present
from touchline.streaming.sinks import log_stream, read_batches, write_batch

#: Where an event comes from.
SOURCE = ["file_name", "modified_at", "seq"]
#: More than any document has events.
PLACES = 1 << 32


def delivery_stream(spark: SparkSession, path: str) -> DataFrame:
    """Delivery records landed as Parquet, in the fixed match-files schema."""
    return log_stream(spark, path, schema=MATCH_FILES)


def file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Whole document files as they land in ``folder``."""
    raw = spark.readStream.format("text").option("wholetext", "true").load(folder)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"),
                      F.col("_metadata.file_modification_time").alias("modified_at"))


class DocumentIngest:
    """foreachBatch sink: a log of the events of accepted deliveries, and a quarantine of rejected ones.

    ``log`` holds records like those of a captured log, with the file, delivery time
    and place of their event.  The deliveries of a batch follow each other by
    modification time and name.  ``ends`` keeps where each partition of the log ended
    after a batch, so a batch that has to be run again gives its records the same
    offsets: the log has no gap, and a reader that saw both attempts sees copies.
    """

    def __init__(self, path: str, partitions: int = 3):
        self.path, self.partitions = path.rstrip("/"), partitions

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates(documents.DELIVERY)
        turn = F.row_number().over(Window.orderBy("modified_at", "file_name"))  # one row per delivery of the batch
        turns = batch.select(*documents.DELIVERY).withColumn("turn", turn.cast("long"))
        created = F.timestamp_millis(F.unix_millis("modified_at") + F.col("seq") * DEFAULT.replay_step_ms)
        events = documents.normalize_documents(batch).join(turns, documents.DELIVERY).select(
            F.col("match_id").alias("key"), encode.event_json().alias("value"), created.alias("timestamp"),
            (F.col("turn") * PLACES + F.col("seq")).alias("place"), *SOURCE)
        before = read_if_present(lambda: read_batches(spark, f"{self.path}/ends").where(F.col("epoch") < epoch_id))
        ends = None if before is None else before.groupBy("partition").agg(F.max("end").alias("end"))
        records = log_writer.numbered(events, ends, ["place"], self.partitions).select(*log_writer.LOG_COLUMNS, *SOURCE)
        written = write_batch(records.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset"), f"{self.path}/log", epoch_id)
        reached = spark.read.schema(records.schema).parquet(written).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
        write_batch(reached, f"{self.path}/ends", epoch_id)
        write_batch(documents.rejected_documents(batch), f"{self.path}/quarantine", epoch_id)

    def log(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.path}/log").drop("epoch")

    def events(self, spark: SparkSession) -> DataFrame:
        return self.log(spark).select("file_name", "modified_at", F.col("key").alias("match_id"), "seq", F.col("value").alias("event"))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.path}/quarantine").drop("epoch")
