"""Repeated passages by hashing the lines and sentences of documents."""

import itertools
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from touchline.llm.batches import parts
from touchline.sources.workspace import written

LINE = re.compile(r"[^\n]+")
SENTENCE = re.compile(r".+?(?:[.!?]+(?=\s)|\Z)")
WORD = re.compile(r"\w+")
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def units_of(text: str | None, min_words: int) -> Iterator[tuple[int, int, list[str]]]:
    """(start, end, words) of every line and sentence of at least ``min_words`` words.

    A shorter sentence is joined to as many of those after it in its line as it
    takes to have enough words, and likewise to those before it.  So whatever
    sentences a repeated part of a line has, some units cover it and nothing else.
    """
    for line in LINE.finditer(text or ""):
        sentences = [(m, words) for m in SENTENCE.finditer(text, *line.span()) if (words := WORD.findall(m[0].lower()))]
        before = [0, *itertools.accumulate(len(words) for _, words in sentences)]
        if before[-1] < min_words or not sentences:
            continue
        runs = {(0, len(sentences))}
        for i in range(len(sentences)):
            runs.add((i, max(i + 1, bisect_left(before, before[i] + min_words))))
            runs.add((min(i, bisect_right(before, before[i + 1] - min_words) - 1), i + 1))
        words = [word for _, words in sentences for word in words]
        for first, last in sorted(runs):
            if first >= 0 and last <= len(sentences):
                head = sentences[first][0]
                yield head.end() - len(head[0].lstrip()), sentences[last - 1][0].end(), words[before[first]:before[last]]


def text_units(docs: DataFrame, id_column: str, text_column: str, min_words: int) -> DataFrame:
    """(id, start, end, high, low) per unit of at least ``min_words`` words; units may overlap.

    start and end are character offsets in the original text.  high and low are
    a 128-bit digest of the unit's lower-cased words, so that case, spacing and
    punctuation do not matter.
    """
    id_field = docs.schema[id_column]

    def run(batches):
        for batch in batches:
            for part in parts(batch, text_column):
                rows, starts, ends, high, low = [], [], [], [], []
                for i, text in enumerate(part[text_column].to_pylist()):
                    for start, end, words in units_of(text, min_words):
                        digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))
                        rows.append(i)
                        starts.append(start)
                        ends.append(end)
                        high.append(int.from_bytes(digest[:8], "big", signed=True))
                        low.append(int.from_bytes(digest[8:], "big", signed=True))
                yield pa.RecordBatch.from_arrays(
                    [part[id_column].take(pa.array(rows, pa.int64())).cast(to_arrow_type(id_field.dataType)), pa.array(starts, pa.int32()),
                     pa.array(ends, pa.int32()), pa.array(high, pa.int64()), pa.array(low, pa.int64())],
                    names=["id", "start", "end", "high", "low"])
    return docs.select(id_column, text_column).mapInArrow(
        run, f"id {id_field.dataType.simpleString()}, start int, end int, high long, low long")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 8) -> DataFrame:
    """(id, start, end, kept_id, kept_start): every unit that repeats an earlier one.

    Of all equal units the one with the least (id, start) stays; the others are
    to be removed from ``start`` to ``end``, which leaves out what belongs to the
    one that stays if both overlap.  Passages may overlap too, as a line and its
    sentences do.  Null and empty texts have no units, and a null id ranks first.  Rows that repeat an id and a text stand
    for the same occurrence and do not repeat each other.
    """
    units = written(text_units(docs, id_column, text_column, min_words), "text-units")
    first = units.groupBy("high", "low").agg(F.min(F.struct("id", "start", "end")).alias("first"), F.count("*").alias("n"))
    # Stored, the first places join as a table of their own, so that Spark can split the rows of a very common unit.
    same = F.col("id").eqNullSafe(F.col("first.id"))
    return (units.join(written(first.where("n > 1").drop("n"), "repeated-units"), ["high", "low"])
            .where(~(same & (F.col("start") == F.col("first.start"))))
            .withColumn("start", F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start"))).where("start < end")
            .select(F.col("id").alias(id_column), "start", "end", F.col("first.id").alias(f"kept_{id_column}"),
                    F.col("first.start").alias("kept_start")))


def kept_between(cuts: list[dict], length: int) -> list[dict]:
    """The stretches of a text that no cut covers; cuts come in order and may overlap."""
    kept, reached = [], 0
    for cut in [*cuts, {"start": length, "end": length}]:
        if reached < cut["start"]:
            kept.append({"start": reached, "end": cut["start"]})
        reached = max(reached, cut["end"])
    return kept


def without_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the passages cut out, and ``kept_spans`` telling where each remaining piece stood.

    A null text stays null and has no spans; a document without passages keeps its
    text.  Rows without an id lose what was found in any of them.  A column of ``docs``
    named kept_spans is replaced.
    """
    cuts = passages.groupBy(F.col(id_column).alias("__cut_id")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("__cuts"))
    joined = docs.drop("kept_spans").join(cuts, F.col(id_column).eqNullSafe(F.col("__cut_id")), "left").drop("__cut_id")
    schema = StructType([*(f for f in joined.schema if f.name != "__cuts"), StructField("kept_spans", SPANS)])

    def run(batches):
        for batch in batches:
            for part in parts(batch, text_column):
                texts, spans = [], []
                for text, found in zip(part[text_column].to_pylist(), part["__cuts"].to_pylist()):
                    kept = None if text is None else kept_between(found or [], len(text))
                    spans.append(kept)
                    texts.append(text if not found or text is None else "".join(text[s["start"]:s["end"]] for s in kept))
                columns = [pa.array(texts, pa.string()) if f.name == text_column else part[f.name] for f in schema.fields[:-1]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, to_arrow_type(SPANS))], names=schema.names)
    return joined.mapInArrow(run, schema)
