"""The prefix trie of a table of conversations: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns.  Most prefixes belong to one
conversation only, and a count-min sketch of all prefix digests tells which:
its estimates never fall short, so an estimate of one proves a single owner.
Such nodes are made where their row lies.  Only prefixes that may be shared are
shuffled and grouped exactly.

What a subtree adds up to is counted along conversations.  Every node belongs to
its smallest member, whose own prefixes are the node's ancestors; so the sums from
the end of each conversation to its beginning, added up by prefix, are the
subtree totals, without walking the trie level by level.
"""

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.source_mixing import word_count
from touchline.sources.workspace import written

#: Rows of the sketch; a lone prefix goes unnoticed only if it meets another one in every row.
SKETCH_ROWS = 3
#: Most cells of a sketch row.  At 3 bits a cell the merged sketch has 12 MB; when it is too full, more prefixes are grouped exactly.
MOST_CELLS = 1 << 25
CHUNK = 1 << 20
#: Fewer nodes than this have more than this fraction of all child nodes each, so these few can be broadcast.
POPULAR = 10_000
NODE = ["depth", "high", "low"]
PARENT = ["parent_high", "parent_low"]


def prefix_rows(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """One row per conversation and prefix: its depth, a 128-bit digest of it and of its parent, the words of its last text.

    The digest combines a hash of every turn and its place by exclusive or, so it is a running aggregate.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    hashed = turns.select(F.col(id_column).alias("conv_id"), F.col(turn_column).alias("turn"), F.xxhash64(F.lit(1), role, text).alias("a"),
                          F.xxhash64(F.lit(2), role, text).alias("b"), word_count(text).alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumns({"depth": F.row_number().over(order).cast("long"), "last": F.lead(F.lit(False), 1, True).over(order)})
    own = placed.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("depth", "b")})
    summed = own.withColumns({"high": F.bit_xor("a").over(upto), "low": F.bit_xor("b").over(upto)})
    return summed.select("conv_id", *NODE, F.col("high").bitwiseXOR(F.col("a")).alias("parent_high"),
                         F.col("low").bitwiseXOR(F.col("b")).alias("parent_low"), "words", "last")


def _cells(high: np.ndarray, low: np.ndarray, row: int, cells: int) -> np.ndarray:
    """The sketch cells of digests in one row: different bits of the digest for each row."""
    mixed = high.view(np.uint64) + np.uint64(2 * row + 1) * low.view(np.uint64)
    return (mixed >> np.uint64(20)).astype(np.int64) & (cells - 1)


def shared_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """A count-min sketch of all digests, cut down to what is asked of it: which cells count more than one prefix row.

    Each task counts its rows up to two.  The counts are added chunk by chunk as
    they stream in, and only the merged bits come to the driver.
    """
    chunk = min(CHUNK, cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((SKETCH_ROWS, cells), np.uint8)
        for batch in batches:
            high, low = (batch[c].to_numpy() for c in ("high", "low"))
            for row in range(SKETCH_ROWS):
                found, times = np.unique(_cells(high, low, row, cells), return_counts=True)
                seen[row, found] = np.minimum(seen[row, found] + np.minimum(times, 2), 2)
        for part, counts in enumerate(seen.reshape(-1, chunk)):
            if counts.any():
                bits = [zlib.compress(np.packbits(counts >= n).tobytes(), 1) for n in (1, 2)]
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "once": [bits[0]], "twice": [bits[1]]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = {}
        for batch in batches:
            for r in batch.to_pylist():
                once, twice = (np.frombuffer(zlib.decompress(r[c]), np.uint8) for c in ("once", "twice"))
                before, more = merged.get(r["part"], (0, 0))
                merged[r["part"]] = (before | once, more | twice | (before & once))
        for part, (_, more) in merged.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "twice": [zlib.compress(more.tobytes(), 1)]})

    counted = prefixes.select("high", "low").mapInArrow(count, "part int, once binary, twice binary")
    result = np.zeros((SKETCH_ROWS * cells // chunk, chunk // 8), np.uint8)
    for r in counted.repartition("part").mapInArrow(merge, "part int, twice binary").collect():
        result[r.part] = np.frombuffer(zlib.decompress(r.twice), np.uint8)
    return result.reshape(SKETCH_ROWS, -1)


def screened(prefixes: DataFrame, shared: np.ndarray) -> DataFrame:
    """``prefixes`` with ``alone`` and ``parent_alone``: true where the sketch proves that one conversation alone has it."""
    cells = shared.shape[1] * 8
    packed = zlib.compress(shared.tobytes(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(SKETCH_ROWS, -1)

        def alone(high, low):
            found = np.zeros(len(high), bool)
            for row in range(SKETCH_ROWS):
                cell = _cells(high, low, row, cells)
                found |= (bits[row, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 0
            return found
        for batch in batches:
            high, low, above_high, above_low, depth = (batch[c].to_numpy() for c in ("high", "low", *PARENT, "depth"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone(high, low)), pa.array(alone(above_high, above_low) & (depth > 1))],
                                             names=[*batch.schema.names, "alone", "parent_alone"])
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return prefixes.mapInArrow(run, f"{fields}, alone boolean, parent_alone boolean")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ids of the conversations that end at each node, ascending and joined by commas, as they stream in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *at, conv in zip(*(batch[c].to_pylist() for c in (*NODE, "conv_id"))):
                if at == node:
                    digest.update(f",{conv}".encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256(str(conv).encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])
    return ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        run, "depth long, high long, low long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], names=[*NODE, "ends_sha256"])


def _with_parents(nodes: DataFrame, owners: DataFrame, n_nodes: int) -> DataFrame:
    """``nodes`` with the conversation that owns their parent; parents with very many children join by broadcast."""
    above = owners.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                          F.col("conv_id").alias("parent_conv_id"), "n_children")
    popular = F.broadcast(above.where(F.col("n_children") > n_nodes / POPULAR).drop("n_children"))
    on = ["depth", *PARENT]
    return nodes.join(popular, on).unionByName(nodes.join(popular, on, "left_anti").join(above.drop("n_children"), on))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Every distinct sequence of first turns, from the root, which has none.

    Returns per node: conv_id (its smallest member), depth, parent_conv_id (the
    smallest member of its parent; null for the root), n_convs (conversations
    that begin so), n_children, n_leaves (nodes without children in its subtree,
    itself included), saved_tokens (words that need not be processed again if every
    node of the subtree is processed once) and ends_sha256 (SHA-256 of the ids of the
    conversations that end here, ascending, joined by commas).

    Turns are equal if role and text are; a null role or text equals an empty one.
    They are ordered by their number, nulls first, and those that share a number by
    a hash, so repeated rows are turns of their own.  Ids must be whole numbers; rows
    without one are left out.  ``conversations`` may name conversations without turns.
    Without any conversation there is no node.
    """
    turns = turns.where(F.col(id_column).isNotNull())
    prefixes = written(prefix_rows(turns, id_column, turn_column, role_column, text_column), "trie-prefixes")
    cells = min(MOST_CELLS, max(1 << 16, 1 << int(4 * prefixes.count()).bit_length()))
    rows = written(screened(prefixes, shared_cells(prefixes, cells)), "trie-screened")
    lone, maybe = rows.where("alone"), rows.where("not alone")

    grouped = maybe.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"), F.max("words").alias("words"),
        *(F.max(c).alias(c) for c in PARENT), F.bool_or("parent_alone").alias("parent_alone"))
    grouped = written(grouped, "trie-grouped")

    # Per conversation from its end: the leaves and savings of the nodes that it owns.
    saved = (F.col("n_convs") - 1) * F.col("words")
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    none = F.lit(None).cast("long")
    owned = grouped.select("conv_id", "depth", none.alias("high"), none.alias("low"), saved.alias("saved"), leaf.alias("leaf")).union(
        lone.where("last").select("conv_id", "depth", none, none, F.lit(0).cast("long"), F.lit(1).cast("long")))
    asked = maybe.select("conv_id", *NODE, F.lit(0).cast("long").alias("saved"), F.lit(0).cast("long").alias("leaf"))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    below = owned.unionByName(asked).withColumns({"saved": F.sum("saved").over(onward), "leaf": F.sum("leaf").over(onward)}).where("high is not null")
    subtrees = below.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))

    child = [(F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low")]
    children = grouped.select(*child).union(lone.where("not parent_alone").select(*child)).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    shared = written(grouped.join(subtrees, NODE).join(children, NODE, "left").join(_end_digests(maybe.where("last")), NODE, "left")
                     .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                     .withColumn("ends_sha256", F.coalesce("ends_sha256", _sha256(F.lit("")))), "trie-shared")

    ends_here = F.when(F.col("last"), _sha256(F.col("conv_id").cast("string"))).otherwise(_sha256(F.lit("")))
    single = lone.withColumns({"n_convs": F.lit(1), "n_children": (~F.col("last")).cast("int"), "n_leaves": F.lit(1), "saved_tokens": F.lit(0),
                               "ends_sha256": ends_here})
    results = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    carried = ["conv_id", "depth", *PARENT, "parent_alone", *results]
    nodes = shared.select(*carried).unionByName(single.select(*carried))
    ids = turns.select(F.col(id_column).alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(id_column)).where("conv_id is not null")
    members = ids.groupBy("conv_id").agg(F.lit(1).alias("one"))
    root = _root(members, prefixes, nodes)
    first = F.lit(members.agg(F.min("conv_id")).first()[0])
    local = nodes.where("depth = 1").withColumn("parent_conv_id", first).unionByName(
        nodes.where("depth > 1 and parent_alone").withColumn("parent_conv_id", F.col("conv_id")))
    met = _with_parents(nodes.where("depth > 1 and not parent_alone"), shared, shared.count() + lone.count())
    columns = ["conv_id", "depth", "parent_conv_id", *results]
    made = root.select(*columns).unionByName(local.select(*columns)).unionByName(met.select(*columns))
    return made.select(*(F.col(c).cast("string" if c == "ends_sha256" else "long").alias(c) for c in columns))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _root(members: DataFrame, prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """The root, from what its children add up to; no row if there is no conversation."""
    turnless = members.join(prefixes.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends = _end_digests(turnless.select(*(F.lit(0).cast("long").alias(c) for c in NODE), "conv_id")).select("ends_sha256")
    total = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    first = nodes.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    # Three tables of at most one row each.
    return total.where("n_convs > 0").join(first).join(ends, F.lit(True), "left").select(
        "conv_id", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        F.greatest(F.coalesce("n_leaves", F.lit(0)), F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", _sha256(F.lit(""))).alias("ends_sha256"))
