"""Match clock text and the millisecond clocks of the pressure window."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_clock(end_time: Column) -> Column:
    """'[MM:SS]' from an event's end time in seconds.

    The time is truncated toward zero to whole seconds (and held to the int
    range); null or NaN gives '[00:00]'.  Minutes never wrap, so a long match
    shows '[100:00]'.  Minutes and seconds keep the sign of the time and are
    written with at least two characters each, so -5.5 s is '[00:-5]'.
    """
    t = F.when(end_time.isNull() | F.isnan(end_time), F.lit(0.0)).otherwise(end_time)
    s = F.greatest(F.least(t, F.lit(2147483647.0)), F.lit(-2147483648.0)).cast("int")
    minutes = (s / 60).cast("int")
    seconds = s - minutes * 60
    return F.format_string("[%02d:%02d]", minutes, seconds)


def event_clock(end: Column) -> Column:
    """Match clock of an event from its ``end`` position (null end counts as 0)."""
    return match_clock(end.getField("time"))


def ingest_ms(ts: Column) -> Column:
    """Record timestamp as whole milliseconds since 1970, truncated."""
    return F.unix_millis(ts)


def match_ms(start: Column) -> Column:
    """Match time of an action's start in whole milliseconds, truncated; null when absent."""
    t = start.getField("time")
    ms = t * 1000.0
    return F.when(t.isNull() | F.isnan(t), F.lit(None).cast("long")).otherwise(
        F.greatest(F.least(ms, F.lit(9.2e18)), F.lit(-9.2e18)).cast("long"))
