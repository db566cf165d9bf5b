"""Sets of log offsets, and which offsets a captured log lacks.

What a log lacks is an array of (first, last) ranges in order, last not included, so
it grows with the gaps of the log and not with its records.  What has been read
of it is kept in pages of one bit per offset, numbered and in order: files may bring the
offsets in any order, and as ranges every second offset would cost 16 bytes each.
"""

import zlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Later than any offset.
END = 1 << 62
#: Offsets that one bitmap of Spark's bitmap functions covers.
BITMAP = 32_768
NONE = np.zeros((0, 2), np.int64)
#: Offsets of one page.
PAGE = 4096
UNREAD = np.zeros(0, np.int64), np.zeros((0, PAGE // 8), np.uint8)


def ranges_of(offsets: np.ndarray) -> np.ndarray:
    """The set of single offsets, given in any order and with repetitions."""
    found = np.unique(offsets)
    breaks = np.flatnonzero(np.diff(found) > 1)
    return np.stack([found[np.append(0, breaks + 1)], found[np.append(breaks, len(found) - 1)] + 1], axis=1) if len(found) else NONE


def union(*sets: np.ndarray) -> np.ndarray:
    """The union of sets whose ranges may come in any order and overlap."""
    rows = np.concatenate([NONE, *sets]).astype(np.int64)
    if not len(rows):
        return rows
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    reach = np.maximum.accumulate(rows[:, 1])
    first = np.flatnonzero(np.append(True, rows[1:, 0] > reach[:-1]))
    return np.stack([rows[first, 0], reach[np.append(first[1:] - 1, len(rows) - 1)]], axis=1)


def holds(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which of ``offsets`` are in the set."""
    if not len(ranges):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
    return (at >= 0) & (offsets < ranges[np.maximum(at, 0), 1])


def pages_of(offsets: np.ndarray) -> tuple:
    """Pages of single offsets, given in any order and with repetitions."""
    numbers, at = np.unique(offsets // PAGE, return_inverse=True)
    bits = np.zeros((len(numbers), PAGE // 8), np.uint8)
    np.bitwise_or.at(bits, (at, offsets % PAGE // 8), np.left_shift(1, offsets % 8).astype(np.uint8))
    return numbers, bits


def merged(*read: tuple) -> tuple:
    """The pages of several sets as one."""
    numbers, bits = (np.concatenate(x) for x in zip(UNREAD, *read))
    order = np.argsort(numbers, kind="stable")
    numbers, first = np.unique(numbers[order], return_index=True)
    return (numbers, np.bitwise_or.reduceat(bits[order], first, axis=0)) if len(numbers) else UNREAD


def were_read(read: tuple, offsets: np.ndarray) -> np.ndarray:
    """Which of ``offsets`` are in the pages."""
    numbers, bits = read
    if not len(numbers):
        return np.zeros(len(offsets), bool)
    at = np.minimum(np.searchsorted(numbers, offsets // PAGE), len(numbers) - 1)
    return (numbers[at] == offsets // PAGE) & (bits[at, offsets % PAGE // 8] >> (offsets % 8) & 1 == 1)


def packed(read: tuple) -> bytes:
    return zlib.compress(b"".join(x.tobytes() for x in read), 1)


def unpacked(data: bytes) -> tuple:
    data = zlib.decompress(data)
    n = len(data) // (8 + PAGE // 8)
    return np.frombuffer(data, np.int64, n), np.frombuffer(data, np.uint8, offset=8 * n).reshape(n, -1)


def _passed(ranges: np.ndarray, offset: int) -> int:
    """The first offset from ``offset`` on that is not in the ranges."""
    at = np.searchsorted(ranges[:, 0], offset, side="right") - 1
    return max(offset, int(ranges[at, 1])) if at >= 0 else offset


def complete_up_to(ranges: np.ndarray, read: tuple = UNREAD) -> int:
    """The first offset from 0 on that is neither in the ranges nor in the pages ``read``."""
    numbers, bits = read
    for i in np.flatnonzero((np.diff(numbers, prepend=-1) != 1) | (bits != 255).any(axis=1)):
        start = int(numbers[i]) * PAGE
        reached = _passed(ranges, (int(numbers[i - 1]) + 1) * PAGE if i else 0)
        if reached < start:
            return reached
        lacks = start + np.flatnonzero(np.unpackbits(bits[i], bitorder="little") == 0)
        lacks = lacks[~holds(ranges, lacks)]
        if len(lacks):
            return int(lacks[0])
    return _passed(ranges, (int(numbers[-1]) + 1) * PAGE if len(numbers) else 0)


def missing_offsets(log: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """Per partition of a captured log the ranges of offsets that it does not hold, up to :data:`END`.

    Offsets are gathered in bitmaps, one bit each, where they are read; only the
    bitmaps with a gap, and those beside one, come to the driver.
    """
    number = F.col("offset") + 1
    maps = log.groupBy("partition", F.bitmap_bucket_number(number).alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    order = Window.partitionBy("partition").orderBy("map")
    beside = maps.withColumns({"before": F.lag("map", 1, 0).over(order), "after": F.lead("map").over(order)})
    gaps = (F.bitmap_count("bits") < BITMAP) | (F.col("before") != F.col("map") - 1) | F.col("after").isNull()
    missing = {}
    for r in beside.where(gaps).orderBy("partition", "map").collect():
        start = (r["map"] - 1) * BITMAP
        bits = np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little")[:BITMAP]
        lacks = missing.setdefault(r.partition, [])
        lacks.append(np.array([[r.before * BITMAP, start]]) if r.before * BITMAP < start else NONE)
        lacks.append(ranges_of(start + np.flatnonzero(bits == 0)))
        if r.after is None:
            lacks.append(np.array([[start + BITMAP, END]]))
    return {partition: [tuple(r) for r in union(*lacks).tolist()] for partition, lacks in missing.items()}
