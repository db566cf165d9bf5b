"""Appending records to a file-backed keyed log.

All records of one key go to one partition (a hash of the key), and each
partition's new offsets continue after its current end in the order the
records are given.  The written table keeps the source position of every
record, so a write that is run again after a stop appends only what is
missing: the log never holds a record twice.  Each append is one Spark job
whose files become visible together when it commits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import scan
from touchline.sources.tables import read_if_present

LOG_COLUMNS = ["key", "value", "timestamp", "partition", "offset"]
#: Where a record comes from, which also orders the records of one key; the first is a position from 0.
SOURCE = ("source_offset", "source_partition")


def _existing(spark: SparkSession, target: str):
    return read_if_present(lambda: spark.read.parquet(target))


def partition_of(source, partitions: int) -> Column:
    """All records of one key go to one partition; records without a key are spread."""
    spread = F.pmod(F.xxhash64(*source), F.lit(partitions))
    return F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))).otherwise(spread).cast("int")


def numbered(records: DataFrame, ends: DataFrame | None, source, partitions: int, block_rows: int = scan.BLOCK_ROWS) -> DataFrame:
    """``records`` with partition and offset, which goes on from ``ends`` (partition, end) in the order of ``source``."""
    placed = records.withColumn("partition", partition_of(source, partitions))
    counted = scan.running_sums(placed, ["partition"], list(source), {"_n": F.lit(1)}, block_rows)
    counted = counted.withColumn("end", F.lit(0)) if ends is None else counted.join(F.broadcast(ends), "partition", "left")
    return counted.withColumn("offset", F.coalesce(F.col("end"), F.lit(0)) + F.col("_n") - 1).drop("_n", "end")


def append_records(spark: SparkSession, records: DataFrame, target: str, partitions: int = 3,
                   block_rows: int = scan.BLOCK_ROWS, source=SOURCE) -> None:
    """Append distinct ``records`` (key, value, timestamp and the ``source`` columns) to ``target``.

    Order within a key follows ``source``.  Offsets are numbered by a
    blocked scan per target partition, and each partition is written by many tasks,
    so one very large key serialises neither.
    """
    source = list(source)
    existing = _existing(spark, target)
    todo = records.dropDuplicates(source)
    if existing is not None:
        todo = todo.join(existing.select(*source), source, "left_anti")
    ends = None if existing is None else existing.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    out = numbered(todo, ends, source, partitions, block_rows).select(*LOG_COLUMNS, *source)
    out.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset").write.mode("append").parquet(target)


def read_log(spark: SparkSession, target: str) -> DataFrame:
    """The written log in the fixed record columns."""
    return spark.read.parquet(target).select(*LOG_COLUMNS)


def raw_records(log: DataFrame) -> DataFrame:
    """Distinct records of a captured log with their source position."""
    return log.dropDuplicates(["partition", "offset"]).select(
        "key", "value", "timestamp", F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"))
