"""Batch jobs over the insight log of a tables folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import decode, encode, feeds, readers
from touchline.plans import raw_log_jobs
from touchline.sources import tables


def decode_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Typed insights; null and undecodable records give no row."""
    ins = decode.decode_insights(tables.insight_log(spark, folder))
    return ins.select("key", "offset", "timestamp", "match_id", "team", "insight", "match_clock")


def rejected_insight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Insight records the decoder cannot read, with the reason."""
    return decode.rejected_insights(tables.insight_log(spark, folder)).select("key", "offset", "reason")


def encode_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded insights written back as keyed records with the four wire members."""
    return encode.encode_insights(decode_insights(spark, folder))


def insight_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One feed line per accepted insight record."""
    return feeds.insight_feed(decode_insights(spark, folder))


def insight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Insights per match, team and text, with first and last record time."""
    return decode_insights(spark, folder).groupBy("match_id", "team", "insight").agg(
        F.count(F.lit(1)).alias("insights"), F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"))


def insight_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure insights that the raw log calls for beside those that the insight log holds.

    status is 'missing' where fewer arrived than expected, 'surplus' where more did, else 'complete'.
    """
    insight = ["match_id", "team", "insight", "match_clock"]
    expected = raw_log_jobs.pressure_alerts_ingest_clock(spark, folder).select(
        *insight, F.lit(1).alias("expected"), F.lit(0).alias("delivered"))
    delivered = decode_insights(spark, folder).select(*insight, F.lit(0).alias("expected"), F.lit(1).alias("delivered"))
    counts = expected.unionByName(delivered).groupBy(*insight).agg(
        F.sum("expected").alias("expected"), F.sum("delivered").alias("delivered"))
    status = F.when(F.col("delivered") < F.col("expected"), "missing") \
        .when(F.col("delivered") > F.col("expected"), "surplus").otherwise("complete")
    return counts.withColumn("status", status)


def _logs(spark, folder):
    return {"events-raw": tables.raw_log(spark, folder), "insights": tables.insight_log(spark, folder)}


def unread_records(spark: SparkSession, folder: str) -> DataFrame:
    """For each reader, the records it has not yet read."""
    return readers.unread_records(tables.reader_commits(spark, folder), _logs(spark, folder))


def reader_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each reader is behind the end of its log, per partition."""
    return readers.reader_lag(tables.reader_commits(spark, folder), _logs(spark, folder))
