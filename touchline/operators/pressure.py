"""Attacking-pressure detection.

The rule, per match over its on-ball actions in log order:

* an action outside the attacking zone (either team) sets the streak to 0
  and keeps the window's anchor time and team;
* an in-zone action opens a window -- streak 1, anchor = now, team = its
  team -- when it is the match's first, its team differs from the window's
  team, or ``now - anchor > window_ms``; otherwise it adds 1 to the streak;
* when the streak reaches ``threshold`` the action is an alert and the
  streak returns to 0, anchor and team kept, so the next streak only gets
  what is left of the old window.

It looks like a tumbling, sliding or session window and is none of them.

Batch plan.  A team change resets the whole state, and so does an in-zone action
later than any window before it could last.  The actions thus split into
independent *runs*, also where one team has the ball for a whole match.  Run numbers come from a blocked scan (:mod:`scan`), which stays
parallel inside a huge match.  Each run is then folded in order by a
streaming ``mapInPandas`` over partitions sorted by (match, run, order): the
fold reads Arrow batches one at a time and carries a window and a streak between
them, so memory stays flat however long a run is.  Inside a batch it loops over
windows, not over actions.  The live detector steps through the same rule action by
action (:class:`PressureState`).  Without expiry the streak is a
count of in-zone actions since the last break, which needs no Python.
"""

import sys
from typing import Optional

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.rules import DEFAULT, Rules
from touchline.operators import scan

# The fold runs in Python workers; ship this module's code with it so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PressureState:
    """Detector state of one match: (streak, anchor, team), plus the window opener's id."""

    __slots__ = ("streak", "anchor", "team", "opener")

    def __init__(self, streak=0, anchor=None, team=None, opener=None):
        self.streak = streak
        self.anchor = anchor
        self.team = team
        self.opener = opener

    def step(self, in_zone: bool, team: str, now: int, ident, window_ms: Optional[int], threshold: int):
        """Apply one on-ball action; returns (streak left by the action, alert)."""
        if not in_zone:
            self.streak = 0
            return 0, False
        if (self.team is None or team != self.team
                or (window_ms is not None and now - self.anchor > window_ms)):
            self.streak = 1
            self.anchor = now
            self.team = team
            self.opener = ident
        else:
            self.streak += 1
        if self.streak >= threshold:
            reached = self.streak
            self.streak = 0
            return reached, True
        return self.streak, False


def _fold_schema(df: DataFrame, order) -> T.StructType:
    fields = list(df.schema.fields)
    fields += [T.StructField("streak", T.IntegerType()), T.StructField("alert", T.BooleanType()),
               T.StructField("anchor_ms", T.LongType())]
    by_name = {f.name: f for f in df.schema.fields}
    fields += [T.StructField(f"window_{c}", by_name[c].dataType) for c in order]
    return T.StructType(fields)


def _opens(run: np.ndarray, now: np.ndarray, window_ms: int) -> np.ndarray:
    """Which in-zone actions open a window; ``run`` is their run's number, ascending.

    A window ends at the first later action more than ``window_ms`` past its anchor,
    which is where the latest time so far of its run passes that mark.  The
    next windows of all runs are looked up together, so there are as many steps as
    the run with the most windows has windows.
    """
    low, opens = now.min(), np.zeros(len(now), bool)
    span = now.max() - low + window_ms + 1
    latest = np.maximum.accumulate(run * span + now - low)
    at = np.flatnonzero(np.diff(run, prepend=-1))
    while len(at):
        opens[at] = True
        following = np.searchsorted(latest, run[at] * span + now[at] - low + window_ms, side="right")
        inside = following < len(now)
        at, following = at[inside], following[inside]
        at = following[run[following] == run[at]]
    return opens


def _make_fold(keys, order, window_ms, threshold):
    group_cols = list(keys) + ["run"]

    def fold(batches):
        # The run that the last batch ended in: its key, what its window began with, and its streak.
        group, opener, streak = None, None, 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            changes = np.zeros(n + 1, bool)
            for c in group_cols:
                values = pdf[c].to_numpy()
                changes[2:] |= values[1:] != values[:-1]
            first, last = (tuple(pdf[c].iloc[i] for c in group_cols) for i in (0, -1))
            changes[1] = first != group
            # Row 0 stands for that run's window so far.
            in_zone = np.append(opener is not None, pdf["in_zone"].to_numpy(dtype=bool))
            columns = {c: np.append(0 if opener is None else opener[c], pdf[c].to_numpy(dtype=np.int64)) for c in ("now", *order)}
            run, row = np.cumsum(changes), np.arange(n + 1)
            opens = np.zeros(n + 1, bool)
            if in_zone.any():
                opens[in_zone] = _opens(run[in_zone], columns["now"][in_zone], window_ms)

            window = np.maximum.accumulate(np.where(opens, row, -1))
            known = window >= np.maximum.accumulate(np.where(changes, row, 0))
            counted = np.cumsum(in_zone) - in_zone[0] + streak
            before = np.where(opens, counted - 1, np.where(in_zone, 0, counted))
            before[0] = 0
            number = counted - np.maximum.accumulate(before)
            left = np.where(in_zone, (number - 1) % threshold + 1, 0)

            out = pdf.copy()
            out["streak"] = left[1:].astype(np.int32)
            out["alert"] = left[1:] == threshold
            for name, c in [("anchor_ms", "now"), *((f"window_{c}", c) for c in order)]:
                out[name] = pd.arrays.IntegerArray(columns[c][window][1:], ~known[1:])
            yield out
            group, streak = last, int(number[-1]) % threshold
            opener = {c: int(v[window[-1]]) for c, v in columns.items()} if known[-1] else None

    return fold


def fold_pressure(actions: DataFrame, keys=("match_id",), order=("offset", "partition"),
                  window_ms: Optional[int] = None, threshold: Optional[int] = None,
                  r: Rules = DEFAULT, block_rows: int = scan.BLOCK_ROWS, distinct_on=None) -> DataFrame:
    """Run the pressure rule over on-ball ``actions``.

    ``actions`` needs the key and order columns, ``team_name`` (not null),
    ``in_zone`` and ``now`` (the clock in milliseconds, not null); with
    ``distinct_on`` copies of a row are dropped on the way.  Adds
    ``run``, ``streak`` (left by the action, ``threshold`` on alerts, 0 out of
    the zone), ``alert``, ``anchor_ms`` and ``window_<order column>`` naming
    the action that opened the current window.  ``window_ms`` and
    ``threshold`` default to the rules; :func:`fold_pressure_no_expiry`
    turns expiry off.
    """
    keys, order = list(keys), list(order)
    wms = r.window_ms if window_ms is None else window_ms
    thr = r.threshold if threshold is None else threshold
    return _fold(actions, keys, order, wms, thr, block_rows, distinct_on)


def fold_pressure_no_expiry(actions: DataFrame, keys=("match_id",), order=("offset", "partition"),
                            threshold: Optional[int] = None, r: Rules = DEFAULT,
                            block_rows: int = scan.BLOCK_ROWS, distinct_on=None) -> DataFrame:
    """The pressure rule with window expiry turned off, as when a backlog is read at once.

    Adds ``run``, ``streak`` and ``alert``.
    """
    thr = r.threshold if threshold is None else threshold
    runs = scan.team_runs(actions, keys, order, block_rows=block_rows, distinct_on=distinct_on)
    spell = Window.partitionBy(*keys, "run", "breaks").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = runs.withColumn("_n", F.count_if("in_zone").over(spell))
    streak = F.when(F.col("in_zone"), (F.col("_n") - 1) % thr + 1).otherwise(0).cast("int")
    return counted.select(*actions.columns, "run", streak.alias("streak"), (streak == thr).alias("alert"))


def _fold(actions, keys, order, window_ms, threshold, block_rows, distinct_on=None):
    runs = scan.team_runs(actions, keys, order, window_ms=window_ms, block_rows=block_rows,
                          distinct_on=distinct_on).drop("breaks")
    schema = _fold_schema(runs, order)
    sorted_runs = runs.repartition(*keys, "run").sortWithinPartitions(*keys, "run", *order)
    return sorted_runs.mapInPandas(_make_fold(keys, order, window_ms, threshold), schema)


# Columns that identify an action in outputs: a log record's (partition, offset).
LOG_IDS = ("partition", "offset")


def alerts(folded: DataFrame, keys=("match_id",), ids=LOG_IDS, r: Rules = DEFAULT) -> DataFrame:
    """Insights of the alerting actions: keys, ids, team, insight, match_clock."""
    return folded.filter(F.col("alert")).select(
        *keys, *ids, F.col("team_name").alias("team"), F.lit(r.pressure_insight).alias("insight"),
        "match_clock")


def windows(folded: DataFrame, keys=("match_id",), ids=LOG_IDS) -> DataFrame:
    """Every in-zone action with its window's anchor and opening action."""
    return folded.filter(F.col("in_zone")).select(
        *keys, *ids, "team_name", F.col("now").alias("now_ms"), "anchor_ms",
        *[f"window_{c}" for c in ids])


def streaks(folded: DataFrame, keys=("match_id",), ids=LOG_IDS) -> DataFrame:
    """Every on-ball action with the streak it leaves and whether it alerted."""
    return folded.select(*keys, *ids, "in_zone", "streak", "alert")


def state(folded: DataFrame, keys=("match_id",), order=("offset", "partition")) -> DataFrame:
    """Detector state per match after its last action, with alert and action counts.

    A grouped aggregate with map-side partial results, so a huge match is
    summarised in parallel.
    """
    ordkey = F.struct(*order)
    left = F.when(F.col("alert"), F.lit(0)).otherwise(F.col("streak"))
    return folded.groupBy(*keys).agg(
        F.max_by(left, ordkey).alias("streak"),
        F.max_by(F.col("team_name"), F.when(F.col("in_zone"), ordkey)).alias("team"),
        F.max_by(F.col("anchor_ms"), ordkey).alias("anchor_ms"),
        F.count_if(F.col("alert")).alias("alerts"),
        F.count(F.lit(1)).alias("actions"),
    ).select(*keys, F.col("streak").cast("int").alias("streak"), "team", "anchor_ms", "alerts", "actions")


def alert_counts(alert_rows: DataFrame, keys=("match_id",), order=("offset", "partition")) -> DataFrame:
    """Alerts per match and team with the clock of the first and last."""
    ordkey = F.struct(*order)
    return alert_rows.groupBy(*keys, "team").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min_by("match_clock", ordkey).alias("first_clock"),
        F.max_by("match_clock", ordkey).alias("last_clock"))
