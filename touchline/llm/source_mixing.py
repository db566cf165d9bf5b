"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order.  A document is due
at its virtual finish time: the words its source has given up to and including
it, divided by the words the source is meant to give in all.  Read in the order
of these times, any prefix of the mix holds the sources in their target
proportions; the mix ends when it reaches its budget.  A source that is to give
more than it has starts over, at most ``passes`` times.

Running totals are taken over slices of the shuffled order and over ranges of
the finish time, so no source and no sorted whole is ever gathered in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.workspace import written

#: Words are stretches of anything but these white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source's shuffled order: one task adds up one slice at a time.
SLICES = 4096
#: Ranges of the finish time up to 1, when every source has given its target; later ones share the last range.
RANGES = 1 << 16
LAST_RANGE = 4 * RANGES


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, budget: int, passes: int) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words each source is to give.

    The budget is shared by weight.  No source gives more than ``passes`` times its
    size; what it cannot give is shared among the others by weight.  That is a
    common level per unit of weight, cut off at each source's limit.  Sources
    without a weight give nothing.
    """
    named = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("_weight"))
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").withColumns(
        {"_weight": F.greatest(F.coalesce("_weight", F.lit(0.0)), F.lit(0.0)), "_limit": F.col("source_size") * F.lit(float(passes))})
    # One row per source: the limits reached first lie first.
    by_limit = Window.orderBy(F.try_divide("_limit", "_weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = rows.withColumn("_level", F.try_divide(F.lit(float(budget)) - full, sharing))
    level = F.max("_level").over(Window.partitionBy(F.lit(0)))
    return levels.withColumn("target", F.coalesce(F.least("_limit", level * F.col("_weight")), F.lit(0.0))).select(
        "source", "source_size", "target")


def mix_to_targets(docs: DataFrame, weights: DataFrame, budget: int | None = None, passes: int = 3, keep: list[str] | None = None,
                   id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How often the mix takes each document, and when.

    Returns every row of ``docs`` with the columns of ``keep`` (its id by default)
    and size (words), source_size, target, finish (virtual finish time of its
    first copy, null if its source gives nothing) and copies (0 to ``passes``).
    ``weights`` holds source and weight.  ``budget`` is the number of words of the
    mix, by default that of all documents.

    The order is a hash of id and text, so runs agree.  A null text has no words,
    and documents without words are never taken.  Null is a source like any other.  Rows that
    repeat id and text are taken like different documents, but the mix ends
    before or after all of them.  Columns of ``keep`` named like a result give way to it.
    """
    results = {"source", "size", "source_size", "target", "finish", "copies"}
    kept = [c for c in (keep or [id_column]) if c.lower() not in results]
    order = F.xxhash64(id_column, text_column)
    sized = written(docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(kept)), F.col(source_column).alias("source"),
                                word_count(F.col(text_column)).alias("size"), order.alias("_order"),
                                F.shiftrightunsigned(order, 52).alias("_slice")), "source-mix-sizes")

    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    sizes = slices.groupBy("source").agg(F.sum("_words").alias("source_size"))
    if budget is None:
        budget = sizes.agg(F.sum("source_size")).first()[0] or 0
    targets = source_targets(sizes, weights, budget, passes).withColumnRenamed("source", "_source")
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(F.col("source").alias("_of"), F.col("_slice").alias("_at"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before")).join(
        targets, F.col("_of").eqNullSafe(F.col("_source"))).drop("_source")

    inside = Window.partitionBy("source", "_slice").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = sized.withColumn("_given", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_at"))).withColumn("_given", F.col("_given") + F.col("_before"))
    queued = written(queued.drop("_of", "_at", "_before", "_slice"), "source-mix-queues")

    def due(number: int) -> Column:
        """The place of a document's copy in the mix: finish time, ties by the shuffled order."""
        finish = F.try_divide(F.col("_given") + F.lit(number) * F.col("source_size"), F.col("target"))
        return F.struct(finish.alias("finish"), F.col("_order").alias("order"), F.col("size").alias("size"))

    giving = (F.col("target") > 0) & (F.col("size") > 0)
    copies = queued.where(giving).select(F.explode(F.array(*map(due, range(passes)))).alias("due")).withColumn(
        "range", F.least(F.floor(F.col("due.finish") * RANGES), F.lit(LAST_RANGE)))
    ranges = copies.groupBy("range").agg(F.sum("due.size").alias("words"))
    total = ranges.withColumn("upto", F.sum("words").over(Window.orderBy("range")))
    last = total.where(F.col("upto") > budget).orderBy("range").first()
    taken = F.lit(passes)
    if last:
        # The budget ends in this range: its copies are sorted, and those that still fit end the mix.
        sorted_copies = Window.orderBy("due").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        fits = copies.where(F.col("range") == last.range).withColumn("upto", F.sum("due.size").over(sorted_copies) + F.lit(last.upto - last.words))
        end = fits.where(F.col("upto") <= budget).agg(F.max("due").alias("due")).first().due
        end = F.struct(F.lit(end.finish).alias("finish"), F.lit(end.order).cast("long").alias("order"), F.lit(end.size).cast("long").alias("size")) if end else None
        before = [F.least(F.floor(due(i)["finish"] * RANGES), F.lit(LAST_RANGE)) < last.range for i in range(passes)]
        taken = sum((b if end is None else b | (due(i) <= end)).cast("int") for i, b in enumerate(before))
    return queued.select(*(F.col(f"k{i}").alias(c) for i, c in enumerate(kept)), "source", "size", "source_size", "target",
                         due(0)["finish"].alias("finish"), F.when(giving, taken).otherwise(0).cast("int").alias("copies"))


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken, globally sorted by virtual finish time."""
    again = mixed.where("copies > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    return again.withColumn("finish", F.col("finish") + F.col("copy") * F.col("source_size") / F.col("target")).orderBy("finish")
