"""Decoding captured log records into events and insights.

A log frame has the columns ``key, value, partition, offset, timestamp``.
Decoding keeps the record columns and adds the typed members; a record the
decoder cannot read is left out of the decoded frame and listed, with its
reason, by the matching ``rejected_*`` operator.  ``on_error="fail"`` stops
the job at the first rejected record instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import jsonshape
from touchline.functions.rows import keep_where
from touchline.functions.schema import EVENT, EVENT_FIELDS

RECORD_COLUMNS = ["key", "partition", "offset", "timestamp"]
INSIGHT_COLUMNS = ["match_id", "team", "insight", "match_clock"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per captured record.

    Copies of a record share its (partition, offset) and are equal in every
    column, so deduplicating on that pair is exact and hashes only two small
    columns.
    """
    return log.dropDuplicates(["partition", "offset"])


def _parsed(log: DataFrame) -> DataFrame:
    """The log with ``_v``, its value as the only element of a JSON list: text after an object is then malformed."""
    listed = F.try_variant_get(jsonshape.parsed_json(log, F.concat(F.lit("["), "value", F.lit("]"))), "$", "array<variant>")
    only = F.when(F.size("_listed") == 1, F.element_at("_listed", 1))
    return log.withColumn("_listed", listed).withColumn("_v", only).drop("_listed")


def with_event_decoding(log: DataFrame, lone_subtypes_ok: bool = False) -> DataFrame:
    """Add ``null_event``, ``reject_reason`` and the nine event members to a log frame.

    A null value, or the text 'null', is a null event: accepted, with all nine
    members null.  Every other value is decoded; ``reject_reason`` tells why a
    value cannot be read, or is null.
    """
    parsed = _parsed(log)
    decoded = jsonshape.decode_event_columns(parsed, "_v", lone_subtypes_ok)
    is_null = F.col("value").isNull() | F.coalesce(F.is_variant_null(F.col("_v")), F.lit(False))
    cols = [c for c in log.columns]
    return decoded.select(
        *cols,
        is_null.alias("null_event"),
        F.when(~is_null, F.col("_reason")).alias("reject_reason"),
        *[F.when(~is_null, F.col(n)).cast(EVENT[n].dataType).alias(n) for n in EVENT_FIELDS],
    )


def _fail_on_reject(df: DataFrame, reason_col: str) -> DataFrame:
    message = F.concat(F.lit("undecodable record at partition "), F.col("partition").cast("string"),
                       F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col(reason_col))
    return df.withColumn(reason_col, F.when(F.col(reason_col).isNotNull(), F.raise_error(message))
                         .otherwise(F.col(reason_col)))


def _check_mode(on_error: str):
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")


def decode_events(log: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed events of a log, keyed by (partition, offset).

    Null events are kept.  Undecodable records are dropped
    (``on_error="drop"``) or stop the job (``on_error="fail"``).
    """
    _check_mode(on_error)
    df = with_event_decoding(log)
    if on_error == "fail":
        df = _fail_on_reject(df, "reject_reason")
    extra = [c for c in log.columns if c not in RECORD_COLUMNS + ["value"]]
    kept = df.select(*RECORD_COLUMNS, *extra, *EVENT_FIELDS, "reject_reason")
    return keep_where(kept, F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_events(log: DataFrame, with_value: bool = False) -> DataFrame:
    """The records the event decoder rejects: key, partition, offset, reason (and value)."""
    df = with_event_decoding(log)
    cols = [F.col("key"), F.col("partition"), F.col("offset"), F.col("reject_reason").alias("reason")]
    if with_value:
        cols.append(F.col("value"))
    return keep_where(df.select(*cols), F.col("reason").isNotNull())


def with_insight_decoding(log: DataFrame) -> DataFrame:
    """Add ``null_event``, ``reject_reason`` and the insight columns to an insight log frame."""
    parsed = _parsed(log)
    decoded = jsonshape.decode_insight_columns(parsed, "_v")
    is_null = F.col("value").isNull() | F.coalesce(F.is_variant_null(F.col("_v")), F.lit(False))
    return decoded.select(
        *log.columns,
        is_null.alias("null_event"),
        F.when(~is_null, F.col("_reason")).alias("reject_reason"),
        F.col("matchId").alias("match_id"), F.col("team"), F.col("insight"),
        F.col("tempoRegulamentar").alias("match_clock"),
    )


def decode_insights(log: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed insights of an insight log; null and undecodable records give no row.

    ``match_id`` comes from the payload's matchId, not from the record key,
    which is kept as ``key``.
    """
    _check_mode(on_error)
    df = with_insight_decoding(log)
    if on_error == "fail":
        df = _fail_on_reject(df, "reject_reason")
    kept = df.select(*RECORD_COLUMNS, *INSIGHT_COLUMNS, "null_event", "reject_reason")
    return keep_where(kept, ~F.col("null_event") & F.col("reject_reason").isNull()) \
        .drop("null_event", "reject_reason")


def rejected_insights(log: DataFrame, with_value: bool = False) -> DataFrame:
    """The insight records the decoder rejects: key, partition, offset, reason (and value)."""
    df = with_insight_decoding(log).select("key", "partition", "offset", F.col("reject_reason").alias("reason"),
                                           *(["value"] if with_value else []))
    return keep_where(df, F.col("reason").isNotNull())
