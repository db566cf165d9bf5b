"""Reading the captured tables of a folder.

A folder holds one Parquet table per name: ``raw_log`` and ``insight_log``
(captured log records), ``match_files`` (delivered match documents) and
``reader_commits`` (position commits of the log readers).
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Error conditions of a folder that does not exist or holds no committed file yet.
NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if nothing has been written there; any other fault is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table, spread over all cores when it fits in one split.

    Decoding JSON is the costly step of every job; a small table stored as
    one row group would otherwise be decoded by one task.  Larger tables are
    read in the splits in which they come.
    """
    df = spark.read.parquet(table_path(folder, name))
    if df.rdd.getNumPartitions() == 1:
        df = df.repartition(spark.sparkContext.defaultParallelism)
    return df


def raw_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_log")


def insight_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "insight_log")


def match_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_files")


def reader_commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reader_commits")
