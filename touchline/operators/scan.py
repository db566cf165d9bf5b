"""Ordered per-key computations that stay parallel when one key is huge.

A running count over a match in log order is a prefix scan.  Partitioning a
window by match alone would put a whole match into one task, and one match
can hold a large share of a log.  These helpers cut every key into blocks of
consecutive positions, scan each block in its own task, scan the small table
of block totals, and add the carry back with one join.  The big frame is
shuffled once, on (key, block); the block table has one row per block.

A frame that is costly to compute should be written before it is scanned,
since its rows and its block totals are read separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions per block.  Blocks bound the rows of one key in one task; the
# block table holds about rows / BLOCK_ROWS entries per key.
BLOCK_ROWS = 1 << 20


def block_of(position: Column, block_rows: int = BLOCK_ROWS) -> Column:
    return F.floor(position / F.lit(block_rows)).cast("long")


def running_sums(df: DataFrame, keys, order, values: dict, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add inclusive running sums of ``values`` (name -> integer Column) per ``keys`` in ``order``.

    ``order[0]`` must be a non-negative integer position (a log offset or a
    sequence number); blocks are cut on it.  Key columns must not be null.
    """
    keys, order = list(keys), list(order)
    d = df.select("*", block_of(F.col(order[0]), block_rows).alias("_blk"),
                  *[c.cast("long").alias(f"_x_{n}") for n, c in values.items()])
    part = keys + ["_blk"]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.select("*", *[F.sum(f"_x_{n}").over(w).alias(f"_l_{n}") for n in values])
    totals = local.groupBy(*part).agg(*[F.sum(f"_x_{n}").alias(f"_t_{n}") for n in values])
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, *[F.coalesce(F.sum(f"_t_{n}").over(wb), F.lit(0)).alias(f"_c_{n}")
                                   for n in values])
    out = local.join(carry, on=part, how="inner")
    kept = [c for c in df.columns if c not in values]
    return out.select(*kept, *[(F.col(f"_l_{n}") + F.col(f"_c_{n}")).alias(n) for n in values])


def team_runs(actions: DataFrame, keys, order, team: str = "team_name", flag: str = "in_zone",
              now: str = "now", window_ms: int = None, block_rows: int = BLOCK_ROWS, distinct_on=None) -> DataFrame:
    """Add ``run`` and ``breaks``: how many runs have begun, and how many unflagged rows came, up to this row.

    A flagged row begins a run if it is its key's first, if the previous flagged
    row has another team, or, with ``window_ms``, if its clock ``now`` is more than
    that past the latest clock of all flagged rows before it: no window opened
    earlier can then still be open.  Unflagged rows belong to the run of the last
    flagged row before them (0 before the first).  Team columns must not be null.

    ``distinct_on`` names columns that identify a row; copies are then
    dropped inside the scan's own shuffle (copies share key and block), so
    removing them costs no exchange of its own.
    """
    keys, order = list(keys), list(order)
    part = keys + ["_blk"]
    flagged = F.col(flag)
    d = actions.withColumn("_blk", block_of(F.col(order[0]), block_rows))
    if distinct_on:
        d = d.repartition(*part).dropDuplicates(part + list(distinct_on))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    ends = d.groupBy(*part).agg(F.max_by(team, F.when(flagged, F.struct(*order))).alias("_last"),
                                F.max(F.when(flagged, F.col(now))).alias("_latest"))
    known = ends.select(*part, F.last("_last", ignorenulls=True).over(earlier_blocks).alias("_known_team"),
                        F.max("_latest").over(earlier_blocks).alias("_known_latest"))
    seen = d.join(known, part).select(
        *d.columns,
        F.coalesce(F.last(F.when(flagged, F.col(team)), ignorenulls=True).over(before), "_known_team").alias("_team"),
        F.greatest(F.max(F.when(flagged, F.col(now))).over(before), "_known_latest").alias("_latest"))
    begins = F.col("_team").isNull() | (F.col(team) != F.col("_team"))
    if window_ms is not None:
        begins = begins | (F.col(now) - F.col("_latest") > window_ms)
    counted = seen.select(*d.columns, F.count_if(flagged & begins).over(upto).alias("_runs"),
                          F.count_if(~flagged).over(upto).alias("_breaks"))

    totals = counted.groupBy(*part).agg(F.max("_runs").alias("_runs"), F.max("_breaks").alias("_breaks"))
    carry = totals.select(*part, *[F.coalesce(F.sum(c).over(earlier_blocks), F.lit(0)).alias(f"{c}_before")
                                   for c in ("_runs", "_breaks")])
    return counted.join(carry, part).select(*actions.columns, (F.col("_runs") + F.col("_runs_before")).alias("run"),
                                            (F.col("_breaks") + F.col("_breaks_before")).alias("breaks"))


def next_values(df: DataFrame, keys, order, value: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replace ``value`` by the first one that is not null from this row on, per ``keys`` in ``order``.

    Rows are gone through from the last to the first: a window that reaches forward
    to the end would be read anew for every row.
    """
    keys, order = list(keys), list(order)
    part = keys + ["_blk"]
    d = df.withColumn("_blk", block_of(F.col(order[0]), block_rows))
    firsts = d.groupBy(*part).agg(F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_first"))
    later_blocks = Window.partitionBy(*keys).orderBy(F.desc("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select(*part, F.last("_first", ignorenulls=True).over(later_blocks).alias("_later"))
    onward = Window.partitionBy(*part).orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = d.withColumn("_here", F.last(value, ignorenulls=True).over(onward)).join(later, part)
    return found.withColumn(value, F.coalesce("_here", "_later")).select(*df.columns)
