"""Connected components of a link table by alternating star contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import stored


def _linked_to_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (long columns a, b): root is the least node it can reach.

    Each step links neighbours to the least node they share.  Only minima are
    aggregated, never neighbour lists, so a node with millions of links costs
    no more memory than any other.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = _linked_to_least(both.where("b > a").union(both.select("a", "a").distinct()), least)
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(_linked_to_least(down, least).union(least.select("a", "m")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
