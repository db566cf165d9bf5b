"""Live per-match state: the running score and the pressure detector.

Both apply a match's records in log order, whatever files, batches and order
the records come in.  :class:`InLogOrder` keeps for each partition of the log the
offsets read so far, one bit each.  A record waits until every offset before it has
been read or is known to be missing, and one that was read before is a copy.

Matches are dealt over :data:`SHARDS` keys.  Each hears of all offsets that a
batch brought, gathered from its files first, and holds the state and the waiting records of
its own matches.
"""

import sys
import time

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from touchline.functions import messages
from touchline.functions.rules import DEFAULT, Rules
from touchline.operators.pressure import PressureState
from touchline.streaming import offsets

# The processors run in Python workers; ship the code of these modules with them.
for module in (__name__, offsets.__name__):
    cloudpickle.register_pickle_by_value(sys.modules[module])

SHARDS = 64
#: Offsets that agree above these bits are gathered by one task.
STRETCH_BITS = 20
#: Records whose offsets agree above these bits are applied together.
TURN_BITS = 18
PLACE = ["match_id", "partition", "offset"]


def offsets_read(read) -> dict:
    """The offsets read so far per partition, from the state that keeps them."""
    return {p: offsets.unpacked(v) for (p,), (v,) in read.iterator()}


def new_records(read, known: dict, rows):
    """The records of a batch that were not read before, each once, frame by frame as they come.

    Rows with ``arrived`` bring the offsets of the batch.  After the last frame they are part of ``known``,
    the offsets read so far, and of the state ``read``.
    """
    seen, arrived = dict(known), {}
    for batch in rows:
        news = batch["arrived"].notna()
        for partition, found in batch[news].groupby("partition")["arrived"]:
            arrived[partition] = offsets.merged(arrived.get(partition, offsets.UNREAD), *map(offsets.unpacked, found))
        records = batch[~news].drop(columns=["shard", "arrived"]).drop_duplicates(["partition", "offset"])
        partitions, places, copies = records["partition"].to_numpy(), records["offset"].to_numpy(), np.zeros(len(records), bool)
        for partition in np.unique(partitions):
            own = partitions == partition
            before = seen.get(partition, offsets.UNREAD)
            copies[own] = offsets.were_read(before, places[own])
            seen[partition] = offsets.merged(before, offsets.pages_of(places[own]))
        if not copies.all():
            yield records[~copies]
    for partition, pages in arrived.items():
        known[partition] = offsets.merged(known.get(partition, offsets.UNREAD), pages)
        read.updateValue((int(partition),), (offsets.packed(known[partition]),))


class ReadOnce(StatefulProcessor):
    """Lets every record through the first time it is read."""

    def init(self, handle) -> None:
        self.read = handle.getMapState("read", "partition int", "pages binary")

    def handleInputRows(self, key, rows, timers):
        yield from new_records(self.read, offsets_read(self.read), rows)

    def close(self) -> None:
        pass


class ScoreRule:
    """Counts a match's goals; one row per goal with the score after it."""

    reads = "side string, match_clock string"
    state = "goals_a int, goals_b int"
    gives = "match_id string, partition int, offset long, side string, goals_a int, goals_b int, match_clock string"

    def apply(self, goals: pd.DataFrame, state: tuple | None) -> tuple[tuple, pd.DataFrame]:
        a, b = state or (0, 0)
        home = (goals["side"] == "A").to_numpy()
        scored = goals.assign(goals_a=a + np.cumsum(home), goals_b=b + np.cumsum(~home))
        return (int(a + home.sum()), int(b + (~home).sum())), scored


class PressureRule:
    """Steps a match through the pressure rule; one row per alert."""

    reads = "team_name string, in_zone boolean, now long, match_clock string"
    state = "streak int, anchor_ms long, team string"
    gives = "match_id string, partition int, offset long, team_name string, match_clock string"

    def __init__(self, window_ms: int, threshold: int, wall_clock: bool):
        self.window_ms, self.threshold, self.wall_clock = window_ms, threshold, wall_clock

    def apply(self, actions: pd.DataFrame, state: tuple | None) -> tuple[tuple, pd.DataFrame]:
        match, alerts = PressureState(*(state or ())), []
        for team, in_zone, now in zip(actions["team_name"], actions["in_zone"], actions["now"]):
            now = int(time.time() * 1000) if self.wall_clock else int(now)
            alerts.append(match.step(bool(in_zone), team, now, None, self.window_ms, self.threshold)[1])
        return (match.streak, match.anchor, match.team), actions[np.array(alerts, bool)]


class InLogOrder(StatefulProcessor):
    """Applies a rule to the records of each match in log order (offset, then partition).

    ``missing`` names the offsets that will not come; without it no record waits, and
    each batch is applied in order as it comes.  A record without a key can be in any
    partition, so its match, ``keyless``, waits for all of them.  A record that was
    thought missing and comes after all is applied when it comes.

    Records are kept packed, by stretches of offsets, and only those of one stretch are unpacked
    at a time, so a match may fill most of a log.
    """

    def __init__(self, rule, missing: dict | None, keyless: str):
        self.rule, self.missing, self.keyless = rule, missing, keyless

    def init(self, handle) -> None:
        self.read = handle.getMapState("read", "partition int", "pages binary")
        self.waiting = handle.getMapState("waiting", "stretch long", "records binary")
        self.matches = handle.getMapState("matches", "match_id string", self.rule.state)

    def handleInitialState(self, key, rows, timers) -> None:
        for match_id, *state in rows.drop(columns="shard").itertuples(index=False):
            self.matches.updateValue((match_id,), tuple(None if pd.isna(v) else v for v in state))

    def handleInputRows(self, key, rows, timers):
        read, come, states = offsets_read(self.read), {}, {}
        for records in new_records(self.read, read, rows):
            for stretch, own in records.groupby(records["offset"].to_numpy() >> TURN_BITS):
                come.setdefault(int(stretch), []).append(_packed(own))
        for records in self._due(come, read):
            lines = []
            for match_id, own in records.sort_values(["offset", "partition"]).groupby("match_id", sort=False):
                if match_id not in states:
                    states[match_id] = self.matches.getValue((match_id,)) if self.matches.containsKey((match_id,)) else None
                states[match_id], found = self.rule.apply(own, states[match_id])
                lines.append(found)
            lines = [found for found in lines if len(found)]
            if lines:
                yield pd.concat(lines)[[f.split()[0] for f in self.rule.gives.split(", ")]]
        for match_id, state in states.items():
            self.matches.updateValue((match_id,), state)

    def _due(self, come: dict, read: dict):
        """The records whose turn has come, of those in ``come`` and of those that waited, stretch by stretch; the others wait on."""
        if self.missing is None:
            for stretch in sorted(come):
                yield _unpacked(come.pop(stretch))
            return
        upto = {p: offsets.complete_up_to(np.array(self.missing.get(p, offsets.NONE), np.int64).reshape(-1, 2), read.get(p, offsets.UNREAD))
                for p in {*read, *self.missing}}
        last = max(upto.values(), default=0)
        held = {stretch for (stretch,) in self.waiting.keys()}
        for stretch in sorted({*come, *(s for s in held if s << TURN_BITS < last)}):
            records = _unpacked([*([self.waiting.getValue((stretch,))[0]] if stretch in held else []), *come.pop(stretch, [])])
            reached = records["partition"].map(upto).fillna(0).astype("int64")
            reached = reached.where(records["match_id"] != self.keyless, min(upto.values(), default=0))
            due = records["offset"] < reached
            if not due.all():
                self.waiting.updateValue((stretch,), (_packed(records[~due]),))
            elif stretch in held:
                self.waiting.removeKey((stretch,))
            if due.any():
                yield records[due]

    def close(self) -> None:
        pass


def _packed(records: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(records, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(pieces: list[bytes]) -> pd.DataFrame:
    return pd.concat([pa.ipc.open_stream(piece).read_pandas() for piece in pieces], ignore_index=True)


def _arrived(batches):
    """The offsets of a task's records, one row per partition."""
    found = {}
    for batch in batches:
        partition, offset = (batch[c].to_numpy() for c in ("partition", "offset"))
        for p in np.unique(partition):
            found[p] = offsets.merged(found.get(p, offsets.UNREAD), offsets.pages_of(offset[partition == p]))
    if found:
        yield pa.RecordBatch.from_pydict({"partition": pa.array(list(found), pa.int32()), "arrived": [offsets.packed(pages) for pages in found.values()]})


def _shard(*by: str):
    return F.pmod(F.xxhash64(*by), F.lit(SHARDS)).cast("int").alias("shard")


def _offsets_for_all(log: DataFrame, columns) -> DataFrame:
    """For every shard the offsets that a batch of ``log`` brings, as rows with ``columns`` (name and type), all of them blank.

    Neighbouring offsets are brought together first, since every file may hold some of them.
    """
    blank = {"partition": F.col("partition"), "offset": F.lit(-1).cast("long")}
    kinds = {"string": F.lit(""), "boolean": F.lit(False), "long": F.lit(0).cast("long"), "bigint": F.lit(0).cast("long")}
    stretch = F.shiftright("offset", STRETCH_BITS)
    return log.select("partition", "offset").repartition("partition", stretch).mapInArrow(_arrived, "partition int, arrived binary").select(
        F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1))).alias("shard"), *((blank[n] if n in blank else kinds[t]).alias(n) for n, t in columns), "arrived")


def read_once(rows: DataFrame, log: DataFrame) -> DataFrame:
    """``rows``, made from single records of the log stream ``log``, without those of copies of a record.

    What is remembered is at most one bit per record and shard.  Each row
    needs the partition and offset of its record; its other columns are text.
    """
    facts = rows.select(_shard("partition", "offset"), "*", F.lit(None).cast("binary").alias("arrived"))
    return facts.union(_offsets_for_all(log, rows.dtypes)).groupBy("shard").transformWithStateInPandas(ReadOnce(), rows.schema, "append", "none")


def in_log_order(records: DataFrame, log: DataFrame, rule, missing: dict | None, known: DataFrame | None, keyless: str) -> DataFrame:
    """``rule`` applied per match to ``records``, which come from the log stream ``log``.

    ``known`` seeds the state: match_id and the columns of the rule's state.
    """
    columns = [tuple(f.split()) for f in rule.reads.split(", ")]
    facts = records.select(_shard("match_id"), *PLACE, *(n for n, _ in columns), F.lit(None).cast("binary").alias("arrived"))
    news = _offsets_for_all(log, [("match_id", "string"), ("partition", "int"), ("offset", "long"), *columns])
    seeds = None if known is None else known.select(_shard("match_id"), "match_id", *(f.split()[0] for f in rule.state.split(", "))).groupBy("shard")
    return facts.union(news).groupBy("shard").transformWithStateInPandas(
        InLogOrder(rule, missing, keyless), rule.gives, "append", "none", initialState=seeds)


def live_running_score(goal_rows: DataFrame, log: DataFrame, missing: dict | None = None, scores: DataFrame | None = None,
                       r: Rules = DEFAULT) -> DataFrame:
    """Score after each goal, with the per-match score kept across batches (no expiry).

    ``goal_rows`` are the goal events of ``log`` with match_id, partition, offset, side
    and match_clock, copies included.  ``scores`` (match_id, goals_a, goals_b) are those
    before the log begins.  See :class:`InLogOrder` for ``missing``.
    """
    scored = in_log_order(goal_rows, log, ScoreRule(), missing, scores, r.unknown_match)
    return scored.withColumn("message", messages.goal_line(F.col("match_id"), F.col("match_clock"),
                                                          F.col("goals_a"), F.col("goals_b")))


def live_pressure_alerts(actions: DataFrame, log: DataFrame, missing: dict | None = None, states: DataFrame | None = None,
                         r: Rules = DEFAULT, wall_clock: bool = False) -> DataFrame:
    """Pressure alerts with per-match (streak, anchor, team) carried across batches.

    ``actions`` are the on-ball actions of ``log`` with match_id, partition, offset,
    team_name, in_zone, now and match_clock, copies included.  ``states`` (match_id,
    streak, anchor_ms, team) are those before the log begins.  With ``wall_clock`` the
    window runs on the reader's own clock at the moment each record is
    applied, as a detector without a clock column must; its output then depends on
    reading speed.
    """
    rule = PressureRule(r.window_ms, r.threshold, wall_clock)
    found = in_log_order(actions, log, rule, missing, states, r.unknown_match)
    return found.select(*PLACE, F.col("team_name").alias("team"), F.lit(r.pressure_insight).alias("insight"), "match_clock")
