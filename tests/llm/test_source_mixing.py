"""The source mix against sorting all copies of all documents in one list."""

import random

from pyspark.sql import functions as F

from touchline.llm import source_mixing

SCHEMA = "doc_id long, source string, text string"


def made_up(spark, draw, n=300):
    """One source holds half of the documents; some texts are null, empty or long, some rows are repeated, some have no source or id."""
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), " ".join(["word"] * draw.choice([0, 1, 5, 9, 40]))) for i in range(n)]
    rows += [(n, "b", None), (n + 1, "tiny", "one"), (None, "c", "no id here"), (None, "c", "no id here"), (n + 2, "empty", " \t")]
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    return docs.withColumns({"size": F.lit("x"), "target": F.lit("x"), "_order": F.lit("x")})


def targets_by_resharing(sizes, weights, budget, passes):
    """Shares what a source cannot give among the others until none is above its limit."""
    fixed = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left = budget - sum(fixed.values())
        share = {s: left * weights[s] / sum(weights[t] for t in free) for s in free}
        above = {s: passes * sizes[s] for s in free if share[s] > passes * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def test_mix_equals_one_sorted_list(spark):
    docs = made_up(spark, random.Random(2))
    weights = {"a": 1, "b": 2, "c": 3, "tiny": 1, "empty": 2, None: 3}
    mixed = source_mixing.mix_to_targets(docs, spark.createDataFrame(list(weights.items()), "source string, weight int"), keep=["doc_id", "text", "size"])
    rows = mixed.collect()
    assert len(rows) == docs.count() and mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "finish", "copies"]
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in weights}
    wanted = targets_by_resharing(sizes, weights, sum(sizes.values()), 3)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - wanted[r.source]) < 1e-6 and r.size == len((r.text or "").split())
    copies = sorted((r.finish + k * r.source_size / r.target, r.size, k < r.copies) for r in rows if r.size for k in range(3))
    taken = [t for *_, t in copies]
    assert taken == sorted(taken, reverse=True), "the mix is the beginning of the sorted copies"
    words = sum(size for _, size, t in copies if t)
    assert sum(sizes.values()) - 45 <= words <= sum(sizes.values())
    for s, target in wanted.items():
        assert abs(sum(r.size * r.copies for r in rows if r.source == s) - target) <= 45
    again = source_mixing.mix_to_targets(docs.repartition(5), spark.createDataFrame(list(weights.items()), "source string, weight int"))
    assert sorted(again.select("source", "size", "copies").collect(), key=str) == sorted(mixed.select("source", "size", "copies").collect(), key=str)


def test_order_budget_and_weights(spark):
    """A smaller budget, a source without a weight, and the mix in its order."""
    docs = made_up(spark, random.Random(3))
    mixed = source_mixing.mix_to_targets(docs, spark.createDataFrame([("a", 1), ("b", 1)], "source string, weight int"), budget=400, passes=1)
    given = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n")).collect()}
    assert given["c"] == given[None] == 0 and abs(given["a"] - 200) <= 45 and abs(given["b"] - 200) <= 45
    order = source_mixing.in_mix_order(mixed).collect()
    assert [r.finish for r in order] == sorted(r.finish for r in order) and sum(r.size for r in order) == given["a"] + given["b"]


def test_nothing_to_mix(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert source_mixing.mix_to_targets(spark.createDataFrame([], SCHEMA), weights).count() == 0
    (row,) = source_mixing.mix_to_targets(spark.createDataFrame([(1, "a", "")], SCHEMA), weights).collect()
    assert (row.size, row.target, row.copies) == (0, 0.0, 0)
