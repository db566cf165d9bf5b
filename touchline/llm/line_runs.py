"""Runs of lines that repeat across documents, from a suffix array built by prefix doubling.

Documents are sequences of line ids.  Each step of prefix doubling ranks the
suffixes by twice as many lines as the step before, from the ranks of their two
halves, until no two suffixes share a rank.  The suffixes of one rank are a
longest-common-prefix interval, and the rank names its earliest suffix.  A
suffix that stands alone drops out, so later steps touch long repeats only.

A suffix is matched with the earliest of the deepest interval that it shares
with one before it.  How far the two agree beyond that depth follows from the
ranks of the lesser depths, in halving steps.  Suffixes that only go on with
the match of the line before them need no look: what is left are the maximal runs.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.workspace import written


#: White space that a line can begin or end with.
WHITE = " \t\r\f\v\u00a0\u3000"


def _document(id_column: str, text):
    """What tells documents apart: the id, and the text where ids repeat."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"))


def _filled(lines):
    """The numbers of the lines that are not blank."""
    return F.filter(F.transform(lines, lambda x, i: F.when(F.trim(x, F.lit(WHITE)) != "", i)), lambda i: i.isNotNull())


def _ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """Suffixes that share ``keys`` with another, ranked by the first occurrence of those keys."""
    first = suffixes.groupBy(*keys).agg(F.min(F.struct("doc", "place")).alias("rank"), F.count("*").alias("n"))
    # Written, the ranks join as a table of their own, so that Spark can split the rows of a very common line.
    return written(suffixes.join(written(first.where("n > 1").drop("n"), "ranks"), list(keys)).drop(*keys), "suffixes")


def _deepened(ranks: DataFrame, step: int) -> DataFrame:
    """The suffixes ranked by ``step`` lines more, from their own rank and that of the suffix ``step`` lines on."""
    ahead = Window.partitionBy("doc").orderBy("place").rangeBetween(step, step)
    halves = ranks.select("doc", "place", F.col("rank").alias("head"), F.first("rank").over(ahead).alias("next"))
    return _ranked(halves.where("next is not null"), "head", "next")


def suffix_ranks(lines: DataFrame) -> list[DataFrame]:
    """(doc, place, rank) by step: the suffixes of ``lines`` (doc, place, digest) that share their first 1, 2, 4, ... lines."""
    levels = [_ranked(lines, "digest")]
    while not levels[-1].isEmpty():
        levels.append(_deepened(levels[-1], 2 ** (len(levels) - 1)))
    return levels[:-1]


def _extended(runs: DataFrame, ranks: DataFrame, step: int) -> DataFrame:
    """``runs``, longer by ``step`` lines where the next lines of both copies have the same rank."""
    here = ranks.select("doc", F.col("place").alias("at"), F.col("rank").alias("mine"))
    there = ranks.select(F.col("doc").alias("first_doc"), F.col("place").alias("first_at"), F.col("rank").alias("other"))
    ends = runs.withColumns({"at": F.col("place") + F.col("n"), "first_at": F.col("first_place") + F.col("n")})
    return ends.join(here, ["doc", "at"], "left").join(there, ["first_doc", "first_at"], "left").select(
        "doc", "place", (F.col("n") + F.when(F.col("mine") == F.col("other"), step).otherwise(0)).alias("n"), "first_doc", "first_place")


def maximal_runs(levels: list[DataFrame], min_lines: int = 2) -> DataFrame | None:
    """(doc, place, n, first_doc, first_place): runs of ``n`` lines that equal earlier ones and go on no further.

    Runs can overlap, where parts of a run stand even earlier elsewhere.
    """
    least = min_lines.bit_length() - 1
    if least >= len(levels):
        return None
    depths = {2 ** level: ranks for level, ranks in enumerate(levels) if 2 ** level >= min_lines}
    if min_lines not in depths:
        depths[min_lines] = _deepened(levels[least], min_lines - 2 ** least)
    later = reduce(DataFrame.union, (ranks.where("rank != struct(doc, place)").select(
        "doc", "place", F.struct(F.lit(depth).alias("n"), "rank").alias("deepest")) for depth, ranks in depths.items()))
    before = Window.partitionBy("doc").orderBy("place")
    matches = later.groupBy("doc", "place").agg(F.max("deepest").alias("deepest")).select(
        "doc", "place", "deepest.n", F.col("deepest.rank.doc").alias("first_doc"), F.col("deepest.rank.place").alias("first_place"))
    goes_on = F.lag(F.struct("first_doc", F.col("first_place") + 1, F.col("place") + 1)).over(before) == F.struct("first_doc", "first_place", "place")
    starts = written(matches.withColumn("goes_on", goes_on).where("goes_on is null or not goes_on"), "runs")
    runs = None
    for level in reversed(range(len(levels))):
        # Runs found at a greater depth first, so that those of this depth are extended by lesser steps only.
        if runs is not None:
            runs = _extended(runs, levels[level], 2 ** level)
        new = starts.where(F.col("n").between(2 ** level, 2 ** (level + 1) - 1)).select("doc", "place", "n", "first_doc", "first_place")
        runs = new if runs is None else runs.union(new)
    return runs


def repeated_stretches(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_lines: int = 2, min_words: int = 8) -> DataFrame:
    """(doc, stretches): per document the places (start, n) of later copies, in lines that are not blank; stretches do not overlap."""
    contents = F.filter(F.transform(F.split(text_column, "\n"), lambda x: F.trim(x, F.lit(WHITE))), lambda x: x != "")
    lines = written(docs.select(_document(id_column, F.col(text_column)).alias("doc"), F.posexplode(contents).alias("place", "content")).select(
        "doc", "place", (F.size(F.split("content", r"\s+")) >= min_words).alias("long"), F.unhex(F.md5("content")).alias("digest")).distinct(), "lines")
    levels = suffix_ranks(lines)
    if not levels:
        return lines.limit(0).groupBy("doc").agg(F.collect_list(F.struct(F.col("place").alias("start"), F.col("place").alias("n"))).alias("stretches"))
    found = levels[0].where("long and rank != struct(doc, place)").select("doc", F.col("place").alias("start"), (F.col("place") + 1).alias("end"))
    runs = maximal_runs(levels, min_lines)
    if runs is not None:
        # A copy that overlaps the first one in its own document leaves the shortest run there.
        start = F.when(F.col("doc") == F.col("first_doc"), F.greatest("place", F.col("first_place") + min_lines)).otherwise(F.col("place"))
        found = found.union(runs.select("doc", start.alias("start"), (F.col("place") + F.col("n")).alias("end")))
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = found.withColumn("start", F.greatest("start", F.max("end").over(before))).where("end > start")
    return apart.groupBy("doc").agg(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("n"))).alias("stretches"))


def delete_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_lines: int = 2,
                         min_words: int = 8) -> DataFrame:
    """``docs`` without later copies of runs of ``min_lines`` or more lines or of a line of ``min_words`` or more words, and ``deleted_lines``, their numbers from 0.

    The copy with the least (id, line) stays, and copies that overlap within one
    document keep the first.  Blank lines are passed over and stay, and the white space
    around a line is ignored.  Null and empty texts stay as they are.  A null id
    ranks first.  Rows that repeat both id and text count as one document and lose the
    same lines; other texts under the same id are documents of their own.  A column
    named deleted_lines is replaced.
    """
    found = repeated_stretches(docs, id_column, text_column, min_lines, min_words).select(F.col("doc").alias("__doc"), "stretches")
    found = found.withColumnRenamed("stretches", "__stretches")
    # Texts go through the join as lines, so that each is cut once and its lines are looked up by number.
    cut = docs.drop("deleted_lines").withColumns({
        "__key": _document(id_column, F.col(text_column)), "__filled": _filled(F.split(text_column, "\n")), text_column: F.split(text_column, "\n")})
    joined = cut.join(found, F.col("__key") == F.col("__doc"), "left")
    deleted = F.flatten(F.transform("__stretches", lambda s: F.slice("__filled", s["start"] + 1, s["n"])))
    left = F.array_except(F.sequence(F.lit(0), F.size(text_column) - 1), deleted)
    text = F.when(F.col("__doc").isNull(), F.array_join(text_column, "\n")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(text_column, i)), "\n"))
    return joined.withColumns({text_column: text, "deleted_lines": F.coalesce(F.array_sort(deleted), F.array().cast("array<int>"))}
                              ).drop("__key", "__doc", "__filled", "__stretches")
