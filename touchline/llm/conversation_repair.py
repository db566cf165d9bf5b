"""Repairing the structure of conversations: the cheapest edits that give alternating turns.

A repaired conversation has an optional system turn and then pairs of a user and
an assistant turn, or no turn at all.  Its turns are kept, given to the other
speaker, deleted or inserted, each at a cost; the letters of these edits in order
are the conversation's audit.

The cheapest audit is found turn by turn.  For each place that the repaired
conversation can have reached, the best audit so far is the end of a linked list
whose beginnings are shared.  Of two audits that cost the same the one that sorts
first wins; where they part is found in few steps by comparing rolling hashes of
their beginnings over doubling distances.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

WHITE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: An unfinished text that stays adds this much.
UNFINISHED = 1
#: Places in a repaired conversation, and where a turn leads by the first letter of its role.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {"s": {START: AFTER_SYSTEM}, "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER}, "a": {AFTER_USER: AFTER_ASSISTANT}}
#: A user or assistant turn can be put in at any place; which of them follows from the place.
SPOKEN = {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
ROLE_OF = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
PRIME = (1 << 61) - 1
#: Edits are settled and written out after this many turns, as far as all open audits agree.
SETTLE = 512


class Audit:
    """The end of a list of edits.

    ``up[k]`` is the audit 2**k edits before, for every 2**k that divides the
    length: two links per edit on average, and any beginning is a few steps away.
    ``code`` is a rolling hash of the letters.
    """

    __slots__ = ("letter", "place", "length", "code", "up")

    def __init__(self, before: "Audit | None", letter: str, place: int):
        self.letter, self.place = letter, place
        if before is None:
            self.length, self.code, self.up = 0, 0, []
            return
        self.length, self.code = before.length + 1, (before.code * 1_000_003 + ord(letter)) % PRIME
        self.up = [before]
        while self.length % (2 << len(self.up) - 1) == 0:
            self.up.append(self.up[-1].up[len(self.up) - 1])


def same(a: Audit, b: Audit) -> bool:
    """Whether two audits of one length are equal.

    Equal hashes are verified: an edit leads from a place to one other place only, so
    equal audits are one object, and two objects with one hash are a collision.
    """
    return a.code == b.code and a is b


def sorts_before(a: Audit, b: Audit) -> bool:
    """Whether the letters of ``a`` sort before those of ``b``."""
    short = min(a.length, b.length)
    ends = []
    for x in (a, b):
        while x.length > short:
            x = next(u for u in reversed(x.up) if u.length >= short)
        ends.append(x)
    x, y = ends
    if same(x, y):
        return a.length < b.length
    while True:
        apart = next(((u, v) for u, v in zip(reversed(x.up), reversed(y.up)) if not same(u, v)), None)
        if apart is None:
            return x.letter < y.letter
        x, y = apart


def _offer(best: dict, place: int, cost: int, before: Audit, letter: str) -> bool:
    """Takes an audit that is longer by ``letter`` as the best for ``place``, if it is."""
    known = best.get(place)
    if known and known[0] < cost:
        return False
    audit = Audit(before, letter, place)
    if known and known[0] == cost and not sorts_before(audit, known[1]):
        return False
    best[place] = (cost, audit)
    return True


def _with_insertions(best: dict) -> dict:
    changed = True
    while changed:
        changed = False
        for place, (cost, audit) in sorted(best.items(), key=lambda item: item[1][0]):
            known = best.get(SPOKEN[place])
            if not known or known[0] >= cost + COSTS[INSERT]:
                if not (known and known[1].up and known[1].up[0] is audit):
                    changed |= _offer(best, SPOKEN[place], cost + COSTS[INSERT], audit, INSERT)
    return best


def next_audits(best: dict, role: str, must_go: bool, unfinished: bool) -> dict:
    """The best (cost, audit) per place after one more turn."""
    after = {}
    for place, (cost, audit) in best.items():
        _offer(after, place, cost + COSTS[DELETE], audit, DELETE)
        if must_go:
            continue
        cost += UNFINISHED * unfinished
        kept = NEXT.get(role[:1], {}).get(place)
        if kept is not None:
            _offer(after, kept, cost + COSTS[KEEP], audit, KEEP)
        _offer(after, SPOKEN[place], cost + COSTS[REROLE], audit, REROLE)
    return _with_insertions(after)


@dataclass
class Repair:
    """One conversation while its turns come in, in order.

    Texts are held only until their edits are settled, so memory does not grow with
    them: it holds a few numbers per turn and 16 bytes per different turn.
    """

    best: dict = field(default_factory=lambda: _with_insertions({START: (0, Audit(None, "", START))}))
    settled: int = 0
    waiting: list = field(default_factory=list)
    seen: set = field(default_factory=set)
    counts: dict = field(default_factory=lambda: dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0))
    numbers: tuple | None = None
    last_role: str | None = None
    audit: list = field(default_factory=list)

    def add(self, number: int | None, role: str | None, text: str | None) -> Iterator[tuple[str, str]]:
        """Takes a turn; yields the repaired turns (role, text) that are settled by now."""
        role, text = role or "", text or ""
        if number is not None:
            low, last, different = self.numbers or (number, None, 0)
            self.numbers = (low, number, different + (number != last))
        if self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = role
        said = text.rstrip(WHITE)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if digest in self.seen else "truncated" if said[-1] not in ".!?" else None
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        self.best = next_audits(self.best, role, fault in ("blank", "duplicate"), fault == "truncated")
        self.waiting.append((role, text))
        if len(self.waiting) >= SETTLE:
            yield from self._settle([audit for _, audit in self.best.values()])

    def _settle(self, open_audits: list[Audit]) -> Iterator[tuple[str, str]]:
        """Writes out the edits that all open audits begin with."""
        ends = {id(a): a for a in open_audits}
        while len(ends) > 1:
            longest = max(ends.values(), key=lambda a: a.length)
            del ends[id(longest)]
            ends[id(longest.up[0])] = longest.up[0]
        (end,) = ends.values()
        edits = []
        while end.length > self.settled:
            edits.append(end)
            end = end.up[0]
        self.settled += len(edits)
        used = 0
        for edit in reversed(edits):
            self.audit.append(edit.letter)
            if edit.letter == INSERT:
                yield ROLE_OF[edit.place], ""
                continue
            role, text = self.waiting[used]
            used += 1
            if edit.letter != DELETE:
                yield (role if edit.letter == KEEP else ROLE_OF[edit.place]), text
        del self.waiting[:used]

    def finish(self) -> Iterator[tuple[str, str]]:
        """Yields the remaining repaired turns; then ``counts``, with the cost, and ``audit`` are complete."""
        cheapest = None
        for place in (START, AFTER_ASSISTANT):
            found = self.best.get(place)
            if found and (cheapest is None or found[0] < cheapest[0] or found[0] == cheapest[0] and sorts_before(found[1], cheapest[1])):
                cheapest = found
        yield from self._settle([cheapest[1]])
        self.counts["cost"] = cheapest[0]
        if self.numbers:
            low, high, different = self.numbers
            self.counts["gaps"] = high - low + 1 - different


def _in_order(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    rows = turns.select(F.col(id_column).alias("conv_id"), F.col(turn_column).cast("long").alias("turn"),
                        F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text")))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation id, repair, repaired turns settled since); the repair is complete when ``counts`` has a cost."""
    current, repair = None, None
    for conv, *turn in _turns(batches):
        if repair is None or conv != current:
            if repair is not None:
                yield current, repair, repair.finish()
            current, repair = conv, Repair()
        yield conv, repair, repair.add(*turn)
    if repair is not None:
        yield current, repair, repair.finish()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


NUMBERS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Per conversation its faults and its cheapest repair.

    Returns conv_id, gaps (turn numbers missing between the least and the
    greatest), blank, duplicate and truncated (turns by their first fault: nothing but
    white space, role and text seen before, no closing mark at the end), illegal
    (neighbouring turns whose roles do not follow each other), cost, audit (letters of
    the edits: K keep, R change the speaker, D delete, I insert) and repaired_sha256
    (of the repaired ``role:text`` lines).

    Turns are taken by number, nulls first, then by role and text.  Null roles and
    texts count as empty.  ``conversations`` may name conversations without turns, which
    have zeros and an empty audit.  Rows without an id form one conversation.
    """
    kind, ids = turns.schema[id_column].dataType.simpleString(), to_arrow_type(turns.schema[id_column].dataType)
    ddl = f"conv_id {kind}, " + ", ".join(f"{c} long" for c in NUMBERS) + ", audit string, repaired_sha256 string"

    def run(batches):
        def rows():
            current, digest, any_turn = None, None, False
            for conv, repair, repaired in _conversations(batches):
                if repair is not current:
                    current, digest, any_turn = repair, hashlib.sha256(), False
                for role, text in repaired:
                    digest.update(f"{chr(10) * any_turn}{role}:{text}".encode("utf-8", "surrogatepass"))
                    any_turn = True
                if "cost" in repair.counts:
                    yield conv, *(repair.counts[c] for c in NUMBERS), "".join(repair.audit), digest.hexdigest()
        yield from _batches(rows(), pa.schema([("conv_id", ids), *((c, pa.int64()) for c in NUMBERS), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    found = _in_order(turns, id_column, turn_column, role_column, text_column).mapInArrow(run, ddl)
    if conversations is not None:
        named = conversations.select(F.col(id_column).alias("_id")).distinct()
        missing = named.join(turns.select(F.col(id_column).alias("_has")).distinct(), F.col("_id").eqNullSafe(F.col("_has")), "left_anti")
        found = found.union(missing.select("_id", *(F.lit(0).cast("long") for _ in NUMBERS), F.lit(""), F.sha2(F.lit("").cast("binary"), 256)))
    return found.withColumnRenamed("conv_id", id_column)


def repaired_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                   text_column: str = "text") -> DataFrame:
    """The repaired conversations themselves: id, turn (counted from 0), role and text."""
    kind, ids = turns.schema[id_column].dataType.simpleString(), to_arrow_type(turns.schema[id_column].dataType)

    def run(batches):
        def rows():
            current, number = None, 0
            for conv, repair, repaired in _conversations(batches):
                if repair is not current:
                    current, number = repair, 0
                for role, text in repaired:
                    yield conv, number, role, text
                    number += 1
        yield from _batches(rows(), pa.schema([("conv_id", ids), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]))
    found = _in_order(turns, id_column, turn_column, role_column, text_column).mapInArrow(run, f"conv_id {kind}, turn long, role string, text string")
    return found.toDF(id_column, turn_column, role_column, text_column)
