"""Passages of benchmark items inside documents, by SimHash over item-sized windows.

Windows as long as an item slide over a text.  A window's SimHash is compared
with the items' through blocks of bits: two fingerprints within the radius
agree in some block up to the radius divided by the number of blocks, so
looking up every near value of each block finds all of them.  Candidates are
then verified by the weighted similarity of their word shingles.
"""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from touchline.llm.batches import parts, stored

SHINGLE = 5
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
RADIUS = 23
ITEMS_PER_PASS = 20_000
PUNCTUATION = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().translate(PUNCTUATION).split()


def shingle_hashes(words: list[bytes], size: int = SHINGLE) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` words, or for all words if there are fewer."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = min(size, len(words))
    mixed = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for i in range(size):
        mixed += hashes[i:i + len(mixed)] * FACTORS[i]
    mixed ^= mixed >> np.uint64(29)
    return mixed * FACTORS[0] ^ (mixed >> np.uint64(32))


def bit_votes(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the bits' votes, so that any window's SimHash is the difference of two rows."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0)])


def with_sharing(items: DataFrame) -> DataFrame:
    """(key, text, shared): ``items`` with the places of the shingles that other items hold too, and how many items do.

    All items count, but those with the same words only once.
    """
    items = stored(items.withColumn("row", F.monotonically_increasing_id()))

    def digest(words: list[bytes]) -> int:
        return int.from_bytes(xxhash.xxh3_64_digest(b" ".join(words)), "big", signed=True)

    def run(batches):
        for batch in batches:
            for part in parts(batch, "text"):
                rows = []
                for row, text in zip(part["row"].to_pylist(), part["text"].to_pylist()):
                    words = words_of(text)
                    size, item = min(SHINGLE, len(words)), digest(words)
                    rows += [(row, item, i, digest(words[i:i + size])) for i in range(len(words) - size + 1 if words else 0)]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                                                 names=["row", "item", "place", "shingle"])
    places = stored(items.select("row", "text").mapInArrow(run, "row long, item long, place int, shingle long"))
    holders = places.select("item", "shingle").distinct().groupBy("shingle").agg(F.count("*").cast("int").alias("n")).where("n > 1")
    shared = places.join(holders, "shingle").groupBy("row").agg(F.collect_list(F.struct("place", "n")).alias("shared"))
    return items.join(shared, "row", "left").select("key", "text", "shared")


class ItemIndex:
    """Benchmark items with their fingerprints under all near values of each block."""

    def __init__(self, items: list[tuple[object, str, list[tuple[int, int]] | None]]):
        kept = [(key, words, shared or []) for key, text, shared in items if (words := words_of(text))]
        kept.sort(key=lambda item: len(item[1]) < SHINGLE)  # items shorter than a shingle come last
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, (_, words, _) in enumerate(kept):
            if len(words) < SHINGLE:
                self.short.setdefault(len(words), {}).setdefault(int(shingle_hashes(words)[0]), []).append(item)
        self.keys = [key for key, *_ in kept]
        kept = [item for item in kept if len(item[1]) >= SHINGLE]
        self.hashes = [shingle_hashes(words) for _, words, _ in kept]
        self.weight = {int(hashes[place]): 1 / n for hashes, (*_, shared) in zip(self.hashes, kept) for place, n in shared}
        self.counts = [Counter(h.tolist()) for h in self.hashes]
        self.holders: dict[int, list[int]] = {}
        for item, counts in enumerate(self.counts):
            for h in counts:
                self.holders.setdefault(h, []).append(item)
        self.known = np.sort(np.fromiter(self.holders, np.uint64, len(self.holders)))
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.known >> np.uint64(42)] = True
        prints = np.array([np.packbits(bit_votes(h)[-1] > 0) for h in self.hashes], np.uint8).reshape(-1, BLOCKS)
        self.prints = np.ascontiguousarray(prints).view(np.uint64).ravel()
        near = np.array([v for v in range(256) if v.bit_count() <= RADIUS // BLOCKS], np.uint8)
        self.blocks = [[[] for _ in range(1 << BLOCK_BITS)] for _ in range(BLOCKS)]
        for item, row in enumerate(prints):
            for block, value in enumerate(row):
                for v in value ^ near:
                    self.blocks[block][v].append(item)
        self.blocks = [[np.array(x, np.int32) for x in block] for block in self.blocks]
        self.lengths = np.array([len(h) for h in self.hashes])

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash is a shingle of some item."""
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of shingles; one that several items share counts for less.

        A shingle that only the window has weighs as much as those of the item that are missing there do on average.
        """
        other = Counter(window.tolist())
        same = missing = 0.0
        n_same = n_missing = 0
        for h, n in self.counts[item].items():
            weight, both = self.weight.get(h, 1.0), min(n, other[h])
            same, missing = same + weight * both, missing + weight * (n - both)
            n_same, n_missing = n_same + both, n_missing + n - both
        added = missing / n_missing * (len(window) - n_same) if n_missing else 0.0
        return same / (same + missing + added)

    def search(self, text: str | None, threshold: float) -> list[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of the best window of each item found in a text.

        A window can only be similar enough if it shares a shingle with an item, so
        windows are drawn around such shingles and nowhere else.  An item of fewer
        than five words is one shingle of its own length, so only equal words match it.
        """
        words = words_of(text)
        short = []
        for length, items in self.short.items():
            hashes = shingle_hashes(words, length) if len(words) >= length else np.zeros(0, np.uint64)
            places = np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items))))
            values, first = np.unique(hashes[places], return_index=True)
            short += [(item, 1.0, int(places[at]), length) for value, at in zip(values.tolist(), first) for item in items[value]]
        if len(words) < SHINGLE or not self.counts:
            return short
        hashes = shingle_hashes(words)
        hits = np.flatnonzero(self.filter[hashes >> np.uint64(42)])
        hits = hits[self.holds(hashes[hits])]
        found: dict[int, tuple[float, int, int]] = {}
        longest = int(self.lengths.max())
        for region in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1) if len(hits) else []:
            low, high = max(0, int(region[0]) - longest), min(len(hashes), int(region[-1]) + longest + 1)
            for at in range(low, high, 4 * longest):
                self._search_region(hashes, at, min(high, at + 5 * longest), threshold, found)
        return short + [(item, similar, first, length + SHINGLE - 1) for item, (similar, first, length) in found.items()]

    def _search_region(self, hashes: np.ndarray, low: int, high: int, threshold: float, found: dict) -> None:
        votes = bit_votes(hashes[low:high])
        near_hits = hashes[low:high]
        present = set(near_hits[self.holds(near_hits)].tolist())
        items = {i for h in present for i in self.holders[h]}
        for item_length in sorted({int(self.lengths[i]) for i in items}):
            length = min(item_length, high - low)  # a text shorter than the item is one window
            prints = np.packbits(votes[length:] - votes[:-length] > 0, axis=1)
            values = prints.copy().view(np.uint64).ravel()
            wanted = {i for i in items if self.lengths[i] == item_length}
            near: dict[int, set[int]] = {}
            for block in range(BLOCKS):
                for value in np.unique(prints[:, block]):
                    if same := wanted.intersection(self.blocks[block][value].tolist()):
                        rows = np.flatnonzero(prints[:, block] == value)
                        for item in same:
                            near.setdefault(item, set()).update(rows[np.bitwise_count(values[rows] ^ self.prints[item]) <= RADIUS].tolist())
            for item, rows in near.items():
                for row in sorted(rows, key=lambda r: int(values[r] ^ self.prints[item]).bit_count()):
                    best = found.get(item, (0.0,))[0]
                    if best == 1:
                        break
                    similar = self.similarity(item, hashes[low + row:low + row + length])
                    if similar >= threshold and similar > best:
                        found[item] = (similar, low + row, length)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """(id, item, similarity, first_word, n_words): benchmark items found in documents, at their best window.

    Words are compared without case and punctuation.  Items go to the tasks in
    passes of bounded size, each over all documents, so a benchmark of any length
    is searched whole.  Items of fewer than five words are found where the same words
    stand.  Null, empty and wordless texts and items match nothing;
    repeated documents or items are reported each for itself.
    """
    items = with_sharing(benchmark.select(F.col(item_column).alias("key"), F.col(item_text_column).alias("text")).where("text is not null"))
    id_type, item_type = docs.schema[id_column].dataType, benchmark.schema[item_column].dataType

    def one_pass(chosen: list[tuple]) -> DataFrame:
        def run(batches):
            index = ItemIndex(chosen)
            for batch in batches:
                for part in parts(batch, text_column):
                    rows = [(i, *hit) for i, text in enumerate(part[text_column].to_pylist()) for hit in index.search(text, threshold)]
                    columns = list(zip(*rows)) or [()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [part[id_column].take(pa.array(columns[0], pa.int64())),
                         pa.array([index.keys[i] for i in columns[1]], to_arrow_type(item_type)), pa.array(columns[2], pa.float64()),
                         pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.int32())],
                        names=["id", "item", "similarity", "first_word", "n_words"])
        return docs.select(id_column, text_column).mapInArrow(
            run, f"id {id_type.simpleString()}, item {item_type.simpleString()}, similarity double, first_word int, n_words int")
    rows, found = ((key, text, shared and [tuple(x) for x in shared]) for key, text, shared in items.toLocalIterator()), None
    while chosen := list(itertools.islice(rows, ITEMS_PER_PASS)):
        found = one_pass(chosen) if found is None else found.union(one_pass(chosen))
    return (one_pass([]) if found is None else found).withColumnsRenamed({"id": id_column, "item": item_column})
