"""Approximate nearest neighbours by counting collisions of random projections.

Vectors are projected on random lines and kept in sorted order per line.  A
query opens a window around its own projection on every line.  Widening all
windows together stands for rehashing into larger buckets, without building
any.  A vector that lies in enough windows has collided often enough to be
verified by its exact inner product.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import stored

LINES = 40
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
#: Half a window's width at first and its growth, as shares of the largest norm.
FIRST_WIDTH, GROWTH, WIDTHS = 0.02, 1.25, 24
#: A vector is verified when it lies in this share of the windows.
COLLISIONS = 0.55
#: Windows grow until this share of the block has been verified.
VERIFIED = 0.35


def lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with one more component that gives all of them length ``norm``.

    Between these and queries without it, the nearest point has the largest inner product.
    """
    rest = np.sqrt(np.maximum(norm ** 2 - (vectors ** 2).sum(1), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


class LineIndex:
    """One block of vectors, in order of projection along every line."""

    def __init__(self, vectors: np.ndarray, norm: float, seed: int):
        self.vectors, self.norm = vectors, norm
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
        projected = lifted(vectors, norm) @ self.lines
        self.order = projected.argsort(axis=0).T.astype(np.intp).copy()
        self.sorted = np.sort(projected, axis=0).T.copy()

    def candidates(self, queries: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """Per query the vectors that collide with it on enough lines.

        All windows together hold at least ``enough`` entries for each vector to be
        verified, so narrower windows than that need not be counted.
        """
        rows = self.vectors.shape[0]
        enough, wanted = int(np.ceil(COLLISIONS * LINES)), min(rows, k + int(VERIFIED * rows))
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        centres = (queries * (self.norm / lengths)) @ self.lines[:-1]
        widths = np.append(FIRST_WIDTH * self.norm * GROWTH ** np.arange(WIDTHS), np.inf)
        low = np.stack([s.searchsorted(c[:, None] - widths) for s, c in zip(self.sorted, centres.T)], axis=2)
        high = np.stack([s.searchsorted(c[:, None] + widths, "right") for s, c in zip(self.sorted, centres.T)], axis=2)
        first = ((high - low).sum(2) >= wanted * enough).argmax(1)
        for query, at in enumerate(first):
            while True:
                windows = [order[a:b] for order, a, b in zip(self.order, low[query, at].tolist(), high[query, at].tolist())]
                found = np.flatnonzero(np.bincount(np.concatenate(windows), minlength=rows) >= enough)
                if len(found) >= wanted:
                    break
                at += 1
            yield found


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, v): vectors that are neither null nor zero and have finite components only, of the most common length."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"), finite.alias("finite")
                          ).where("id is not null and finite and exists(v, x -> x != 0)").select("id", "v")
    common = kept.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("v") == (common.n if common else 0))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
                       seed: int = 7) -> DataFrame:
    """(query_id, rank, id, score): for each row that meets ``is_query`` its ``k`` nearest other rows found.

    Nearness is the inner product in double precision, ties go to the lesser id.
    Every block of queries meets every block of vectors in a task of its own, and
    only the best ``k`` of each pair go on.  Vectors that are null, zero, of an odd
    length or hold null or non-finite components take no part; rows that repeat an
    id are candidates each for itself, but never for their own id.
    """
    rows = stored(usable(vectors.where(is_query), id_column, vector_column).withColumn("asks", F.lit(True)).unionByName(
        usable(vectors, id_column, vector_column).withColumn("asks", F.lit(False))))
    size = rows.groupBy("asks").agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("square")).collect()
    numbers = {r.asks: r for r in size}
    norm = float(np.sqrt(numbers[False].square)) if False in numbers else 1.0

    def packed(asks: bool, most: int, name: str) -> DataFrame:
        blocks = max(1, -(-numbers[asks].n // most)) if asks in numbers else 1
        return rows.where(F.col("asks") == asks).groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(f"{name}_block")).agg(
            F.collect_list(F.struct("id", "v")).alias(name))
    pairs = packed(False, BLOCK_VECTORS, "base").crossJoin(packed(True, BLOCK_QUERIES, "asked")).repartition(
        max(1, rows.sparkSession.sparkContext.defaultParallelism), "base_block", "asked_block")

    def search(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                base, asked = batch["base"][at].values, batch["asked"][at].values
                ids, queries = (np.asarray(x.field("id")) for x in (base, asked))
                matrix, wanted = (np.asarray(x.field("v").flatten()).reshape(len(x), -1) for x in (base, asked))
                index, out = LineIndex(matrix, norm, seed), []
                for query_id, query, found in zip(queries, wanted, index.candidates(wanted, k + 1)):
                    found = found[ids[found] != query_id]
                    scores = matrix[found] @ query
                    if len(found) > k:
                        near = scores >= np.partition(scores, -k)[-k]
                        found, scores = found[near], scores[near]
                    best = np.lexsort((ids[found], -scores))[:k]
                    out.append((np.full(len(best), query_id), ids[found][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "id", "score"])
    found = pairs.select("base", "asked").mapInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
