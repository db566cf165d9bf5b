"""True match ids of captured records: misspelled keys and keys that were lost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sizing import broadcast_if_small
from touchline.operators import decode, scan
from touchline.operators.logframes import KEY
from touchline.sources.workspace import written

#: Microseconds of a player's timeline that one task goes through.
HOUR = 3_600_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spelling(key: str):
    """What the spellings of one match have in common: the key without outer spaces, in lower case."""
    return F.translate(F.trim(F.col(key)), UPPER, LOWER)


def recovered_match_ids(log: DataFrame) -> DataFrame:
    """Every record with ``match_id`` and what was done: kept, respelled, recovered or lost.

    A match is named by its commonest spelling.  A record without a key belongs to the
    match of the keyed record that names the same player nearest in time; it stays lost if there
    is none or if several matches are equally near.
    """
    read = decode.with_event_decoding(log, lone_subtypes_ok=True)
    player = F.when(F.col("from.id").isNotNull() & F.col("from.name").isNotNull(), F.col("from"))
    records = written(read.select(*KEY, "key", spelling("key").alias("_spelling"), F.unix_micros("timestamp").alias("_at"),
                                  F.when(F.col("reject_reason").isNull(), player).alias("_player")).dropDuplicates(KEY), "named-records")
    spellings = records.where("key is not null").groupBy("_spelling", "key").agg(F.count("*").alias("n"))
    names = spellings.groupBy("_spelling").agg(F.min_by("key", F.struct(-F.col("n"), "key")).alias("match_id"))
    keyed = records.where("key is not null").join(broadcast_if_small(names), "_spelling")
    lost = records.where("key is null")

    # One row per player and moment: the matches whose records name the player then.
    who = ["_id", "_name"]
    named = [F.col("_player.id").alias("_id"), F.col("_player.name").alias("_name")]
    asked = lost.where("_player is not null").select(*named, "_at").distinct()
    seen = keyed.where("_player is not null").select(*named, "_at", "match_id").join(
        broadcast_if_small(asked.select(*who).distinct()), who, "left_semi")
    moments = seen.unionByName(asked, allowMissingColumns=True).groupBy(*who, "_at").agg(F.min("match_id").alias("low"), F.max("match_id").alias("high"))
    near = F.when(F.col("low").isNotNull(), F.struct("_at", "low", "high"))
    timeline = written(moments.select(*who, "_at", (-F.col("_at")).alias("_back"), near.alias("later"), near.alias("earlier")), "player-moments")
    timeline = scan.next_values(timeline, who, ["_at"], "later", HOUR)
    timeline = scan.next_values(timeline, who, ["_back"], "earlier", HOUR)
    ahead, behind = F.col("later._at") - F.col("_at"), F.col("_at") - F.col("earlier._at")
    nearest = F.least(ahead, behind)
    low = F.least(F.when(ahead == nearest, F.col("later.low")), F.when(behind == nearest, F.col("earlier.low")))
    high = F.greatest(F.when(ahead == nearest, F.col("later.high")), F.when(behind == nearest, F.col("earlier.high")))
    found = timeline.select(*who, "_at", F.when(low == high, low).alias("match_id"))
    placed = lost.select(*KEY, "key", *named, "_at").join(found, [*who, "_at"], "left")

    action = F.when(F.col("key") == F.col("match_id"), "kept").when(F.col("key").isNotNull(), "respelled") \
        .when(F.col("match_id").isNotNull(), "recovered").otherwise("lost")
    columns = [*KEY, "key", "match_id"]
    return keyed.select(columns).unionByName(placed.select(columns)).withColumn("action", action)
