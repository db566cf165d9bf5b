"""Encoding events and insights as keyed log records in the strict wire shape."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.schema import EVENT_FIELDS

_WRITE_NULLS = {"ignoreNullFields": "false"}


def event_json() -> Column:
    """JSON text of the nine event members, nulls written, struct members all present."""
    return F.to_json(F.struct(*[F.col(n) for n in EVENT_FIELDS]), _WRITE_NULLS)


def is_null_event() -> Column:
    """A null event has all nine members null; a decoded event always has an index."""
    return F.col("index").isNull() & F.col("type").isNull() & F.col("team").isNull()


def event_value() -> Column:
    """The log value of a decoded event: its JSON text, or null for a null event."""
    return F.when(~is_null_event(), event_json())


def encode_events(events: DataFrame) -> DataFrame:
    """key, partition, offset and value for decoded events."""
    return events.select("key", "partition", "offset", event_value().alias("value"))


def insight_json(match_id: Column, team: Column, insight: Column, match_clock: Column) -> Column:
    """JSON text with exactly the four wire members, nulls written."""
    return F.to_json(F.struct(match_id.alias("matchId"), team.alias("team"), insight.alias("insight"),
                              match_clock.alias("tempoRegulamentar")), _WRITE_NULLS)


def encode_insights(insights: DataFrame) -> DataFrame:
    """offset, key and value of insight records; the key is the payload's match id."""
    return insights.select("offset", F.col("match_id").alias("key"),
                           insight_json(F.col("match_id"), F.col("team"), F.col("insight"),
                                        F.col("match_clock")).alias("value"))
