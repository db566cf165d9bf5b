"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are searched with the generalised pigeonhole principle.  The 64
bits are cut into parts, correlated bits together, and each part gets its own
threshold: if the thresholds plus one add up to the radius plus one, any two
fingerprints within the radius agree to within the threshold in at least one
part.  The thresholds come from a dynamic programme over estimated numbers of
keys and candidates, so a frequent part is probed less.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import add_columns, stored
from touchline.llm.components import connected_components

BITS = 64
HASH_SEED = 42
CELL_ROWS = 8192
CANDIDATE_COST = 0.05


def simhash(text: str | None, words_per_shingle: int) -> int:
    """Bitwise majority over the 64-bit hashes of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    joined = b" ".join(words)
    last = min(words_per_shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e - 1], HASH_SEED) for s, e in zip(starts, ends[last:].tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, words_per_shingle: int) -> DataFrame:
    """(id, fp) per document; fp is the fingerprint as a signed long."""
    def start():
        return lambda texts: [[simhash(t, words_per_shingle) for t in texts]]
    return add_columns(docs, text_column, "fp long", start, keep=[id_column])


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(fps, "<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and the matrix of how often two bits are set together, over all of them."""
    def count(batches):
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            ones = _bits(np.asarray(batch["fp"])).astype(np.float32)
            total, rows = total + ones.T @ ones, rows + len(ones)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()),
                                          pa.array([*total.ravel(), rows], pa.float64())], names=["cell", "n"])
    cells = fps.select("fp").mapInArrow(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    values = np.zeros(BITS * BITS + 1)
    for row in cells:
        values[row.cell] = row.n
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def group_bits(together: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of near-equal size, each grown from a seed by strongest correlation."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        group = [max(left, key=lambda b: (related[b, list(left)].sum(), -b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def agreement(share: np.ndarray, threshold: int) -> float:
    """Estimated chance that two fingerprints differ in at most ``threshold`` of the bits with these set shares."""
    chance = np.array([1.0])
    for differs in 2 * share * (1 - share):
        chance = np.convolve(chance, [1 - differs, differs])
    return float(chance[:threshold + 1].sum())


def allocate(groups: list[list[int]], share: np.ndarray, rows: int, radius: int) -> tuple[float, list[int]]:
    """Cheapest thresholds (-1: part not probed, 0 or 1) whose values plus one add up to radius + 1."""
    best = {0: (0.0, [])}
    for group in groups:
        step = {}
        for (used, (cost, chosen)), t in itertools.product(best.items(), (-1, 0, 1)):
            keys = {-1: 0, 0: 1, 1: 1 + len(group) / 2}[t]
            pairs = rows / 2 * agreement(share[group], t) if t >= 0 else 0
            new = (cost + rows * (keys + CANDIDATE_COST * pairs), [*chosen, t])
            if used + t + 1 <= radius + 1 and new < step.get(used + t + 1, (np.inf, [])):
                step[used + t + 1] = new
        best = step
    return best.get(radius + 1, (np.inf, []))


def plan_parts(rows: int, together: np.ndarray, radius: int) -> list[tuple[list[int], int]]:
    """The parts to probe, with their thresholds, for the cheapest number of parts."""
    share = np.diag(together) / max(rows, 1)
    options = []
    for parts in range((radius + 2) // 2, radius + 2):
        groups = group_bits(together, rows, parts)
        cost, thresholds = allocate(groups, share, rows, radius)
        options.append((cost, parts, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(options)[2]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def part_keys(fps: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """(part, value, exact, fp): each fingerprint under its value in every part, and where the threshold
    is one also under the values with one more bit set; values one bit apart then share a key."""
    def entry(part, value, exact):
        return F.struct(F.lit(part).alias("part"), value.alias("value"), F.lit(exact).alias("exact"))

    def keys_of(part, group, threshold):
        value = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in group))))
        unset = F.filter(F.array(*(F.lit(_signed(1 << b)) for b in group)), lambda b: F.col("fp").bitwiseAND(b) == 0)
        more = [F.transform(unset, lambda b: entry(part, value.bitwiseOR(b), 0))] if threshold else []
        return [F.array(entry(part, value, 1)), *more]
    keys = [k for part, (group, threshold) in enumerate(plan) for k in keys_of(part, group, threshold)]
    return fps.select("fp", F.explode(F.concat(*keys)).alias("k")).select("k.*", "fp")


def forest(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect what is connected among ``fps``, fewer than there are fingerprints."""
    links, left = [], np.unique(fps).view(np.uint64)  # of a signed number, only the bits of its absolute value are counted
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(at.view(np.int64)), int(x)) for x in found.view(np.int64)]
                reached += list(found)
    return links


def links_within(fps: DataFrame, radius: int) -> DataFrame:
    """(a, b): links between distinct fingerprints within ``radius`` bits, enough to keep all components.

    Fingerprints that share a part's key are compared in cells.  A key with
    many fingerprints is cut into chunks and every pair of chunks is a cell of
    its own, so no task ever holds more than two chunks.
    """
    keys = part_keys(fps, plan_parts(*bit_statistics(fps), radius))
    shared = keys.groupBy("part", "value").agg(F.count("*").alias("n"), F.sum("exact").alias("exact")).where(
        "n > 1 and exact > 0").select("part", "value", F.ceil(F.col("n") / CELL_ROWS).cast("int").alias("chunks"))
    chunk, other = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int"), F.col("other")
    cells = (keys.drop("exact").join(shared, ["part", "value"])
             .select("part", "value", "fp", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
             .groupBy("part", "value", F.least("chunk", other).alias("low"), F.greatest("chunk", other).alias("high"))
             .agg(F.collect_list("fp").alias("fps")))

    def compare(batches):
        for batch in batches:
            links = [link for fps in batch["fps"] for link in forest(np.asarray(fps.values), radius)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])
    return cells.select("fps").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) per document row.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    component_id is the least id that can be reached over links.  Null and
    wordless texts have fingerprint zero and link like any other.  Repeated
    rows stay repeated; a row with a null id takes part and gets the group's
    least known id (null if there is none).  Other columns are not read.
    """
    prints = stored(fingerprints(docs, id_column, text_column, words_per_shingle))
    distinct = prints.groupBy("fp").agg(F.min(id_column).alias("first"))
    roots = connected_components(links_within(distinct, radius))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        F.col(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
