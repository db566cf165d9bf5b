"""Fixed schemas of the records the system reads and writes.

The event shape is fixed: nine members, with players, teams and types as
``{id, name}`` pairs and positions as ``{frame, time, x, y}``.  There is no
schema inference anywhere; every reader applies these types.
"""

from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

LOCATION = T.StructType([
    T.StructField("frame", T.IntegerType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

# The nine members of an event, in wire order.
EVENT_FIELDS = ["index", "team", "type", "subtypes", "start", "end", "period", "from", "to"]

EVENT = T.StructType([
    T.StructField("index", T.IntegerType()),
    T.StructField("team", ITEM),
    T.StructField("type", ITEM),
    T.StructField("subtypes", T.ArrayType(ITEM)),
    T.StructField("start", LOCATION),
    T.StructField("end", LOCATION),
    T.StructField("period", T.IntegerType()),
    T.StructField("from", ITEM),
    T.StructField("to", ITEM),
])

# A captured log record, as a Kafka source delivers it with key and value
# cast to text.
LOG = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Wire member names of an insight, in order.
INSIGHT_MEMBERS = ["matchId", "team", "insight", "tempoRegulamentar"]

MATCH_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

READER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])
