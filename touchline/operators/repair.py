"""Cleaning a captured event log: retries, loosely written events and unreadable values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.schema import EVENT_FIELDS
from touchline.operators import decode

KEY = ["partition", "offset"]


def repair_records(log: DataFrame) -> DataFrame:
    """Every distinct record with its ``action`` and, where it can be read, its event.

    * ``retry``: key, value and timestamp repeat a record with a smaller offset in the partition;
    * ``kept``: the event decoder accepts it, null events included;
    * ``repaired``: accepted once a lone subtypes object is read as a list of one;
    * ``quarantined``: anything else, with ``reason`` and the raw ``value``.
    """
    first = log.groupBy("partition", "key", "value", "timestamp").agg(F.min("offset").alias("offset"))
    strict = decode.with_event_decoding(first.select(log.columns))
    # Only values that the strict decoder rejects are read again, by the lenient one.
    again = decode.with_event_decoding(strict.select(
        "key", *KEY, "timestamp", F.col("value").alias("raw"), F.col("reject_reason").alias("strict_reason"),
        F.struct(*EVENT_FIELDS).alias("strict"),
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")), lone_subtypes_ok=True)
    action = F.when(F.col("strict_reason").isNull(), "kept").when(F.col("reject_reason").isNull(), "repaired") \
        .otherwise("quarantined")
    read = again.withColumn("action", action)
    event = [F.when(F.col("action") == "kept", F.col("strict")[n]).when(F.col("action") == "repaired", F.col(n)).alias(n)
             for n in EVENT_FIELDS]
    unread = F.col("action") == "quarantined"
    read = read.select("key", *KEY, "timestamp", "action", *event, F.when(unread, F.col("raw")).alias("value"),
                       F.when(unread, F.col("reject_reason")).alias("reason"))
    retries = log.select("key", *KEY, "timestamp").dropDuplicates(KEY).join(first.select(*KEY), KEY, "left_anti")
    return read.unionByName(retries.withColumn("action", F.lit("retry")), allowMissingColumns=True)
