"""Conversation repair and the prefix trie against brute force.  All chat turns here are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchline.llm import conversation_repair, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY = hashlib.sha256(b"").hexdigest()


def chats(spark, rows, parts=3):
    """Turns with two more columns whose names clash with results."""
    return spark.createDataFrame(rows, SCHEMA).repartition(parts).withColumns({"cost": F.lit("x"), "depth": F.lit("x")})


def cheapest_repair(turns):
    """Cost, audit and repaired turns by trying every edit in order of cost, then of letters."""
    faults, seen = [], set()
    for role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    heap, closed = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, used, last, made = heapq.heappop(heap)
        if (used, last) in closed:
            continue
        closed.add((used, last))
        if used == len(turns) and last in ("", "a"):
            return cost, audit, made
        for speaker in after[last].replace("s", ""):
            heapq.heappush(heap, (cost + 2, audit + "I", used, speaker, made + ((names[speaker], ""),)))
        if used < len(turns):
            (role, text), late = turns[used], faults[used] == "truncated"
            heapq.heappush(heap, (cost + 3, audit + "D", used + 1, last, made))
            if faults[used] in ("", "truncated"):
                if role[:1] and role[:1] in after[last]:
                    heapq.heappush(heap, (cost + late, audit + "K", used + 1, role[:1], made + ((role, text),)))
                for speaker in after[last].replace("s", ""):
                    heapq.heappush(heap, (cost + 2 + late, audit + "R", used + 1, speaker, made + ((names[speaker], text),)))


def random_chat(draw, turns):
    return [(draw.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]),
             draw.choice(["", " \n", "Yes.", "No", "Why?", f"Answer {draw.randint(0, 9)}.", f"Half {draw.randint(0, 99)}"])) for _ in range(turns)]


@pytest.mark.parametrize("settle", [1, 3, 512])
def test_repair_equals_trying_every_edit(monkeypatch, settle):
    monkeypatch.setattr(conversation_repair, "SETTLE", settle)
    draw = random.Random(settle)
    for n in list(range(9)) * 60:
        turns = random_chat(draw, n)
        repair, made = conversation_repair.Repair(), []
        for number, turn in enumerate(turns):
            made += repair.add(number, *turn)
        made += repair.finish()
        assert (repair.counts["cost"], "".join(repair.audit), tuple(made)) == cheapest_repair(turns), turns


def test_audits_sort_like_their_letters():
    draw = random.Random(1)
    for _ in range(300):
        root = conversation_repair.Audit(None, "", 0)
        start = root
        for _ in range(draw.randint(0, 40)):
            start = conversation_repair.Audit(start, draw.choice("KRDI"), 0)
        shared, first, second = spelled(start), start, start
        for letter in "K" + "".join(draw.choices("KRDI", k=draw.randint(0, 70))):
            first = conversation_repair.Audit(first, letter, 0)
        for letter in "R" + "".join(draw.choices("KRDI", k=draw.randint(0, 70))):
            second = conversation_repair.Audit(second, letter, 0)
        assert spelled(first).startswith(shared) and conversation_repair.sorts_before(first, second)
        assert not conversation_repair.sorts_before(second, first) and not conversation_repair.sorts_before(first, first)
        assert conversation_repair.sorts_before(start, first) and not conversation_repair.sorts_before(first, start)


def spelled(audit):
    return (spelled(audit.up[0]) if audit.up else "") + audit.letter


def test_repaired_conversations(spark):
    """Numbers out of order, missing and null, null roles and texts, repeated rows, a null id, a long conversation, one without turns."""
    rows = [(1, 4, "assistant", "Two"), (1, 1, "user", "One?"), (1, 1, "user", "One?"), (1, None, "system", "Be brief."),
            (2, None, None, None), (None, 0, "user", "Who?"), (None, 1, "assistant", "Nobody.")]
    rows += [(3, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"Turn {i}.") for i in range(3000)]
    table = chats(spark, rows)
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(table, spark.range(5).toDF("conv_id")).collect()}
    assert set(found) == {None, 0, 1, 2, 3, 4}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 4, "KKDK")
    assert one.repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:One?\nassistant:Two").hexdigest()
    assert (found[2].blank, found[2].cost, found[2].audit, found[2].repaired_sha256) == (1, 3, "D", EMPTY)
    assert found[3].audit == "K" * 3000 and found[None].audit == "KK"
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", EMPTY)
    turns = conversation_repair.repaired_turns(table).where("conv_id = 1").orderBy("turn").collect()
    assert [tuple(t)[1:] for t in turns] == [(0, "system", "Be brief."), (1, "user", "One?"), (2, "assistant", "Two")]
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0


def trie_by_walking(chats_by_id):
    """The same nodes from a dictionary of prefixes."""
    members = defaultdict(list)
    for conv, turns in sorted(chats_by_id.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    below = {node: [n for n in members if n[:len(node)] == node] for node in members}
    children = {node: sum(len(n) == len(node) + 1 for n in below[node]) for node in members}
    out = set()
    for node, convs in members.items():
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below[node] if n)
        ends = ",".join(str(c) for c in convs if len(chats_by_id[c]) == len(node))
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node],
                 sum(children[n] == 0 for n in below[node]), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("cells", [None, 8])
def test_trie_equals_walking_all_prefixes(spark, monkeypatch, cells):
    """Also with a sketch so full that it proves hardly anything."""
    if cells:
        monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    draw = random.Random(4)
    by_id = {c: [(draw.choice(["user", "assistant"]), draw.choice(["Yes.", "No, not now.", "", "Why?"])) for _ in range(draw.randint(0, 6))]
             for c in range(150)}
    by_id |= {c: by_id[3] for c in range(150, 190)}
    by_id[200] = [("user", f"word {i}") for i in range(300)]
    rows = [(c, i if i else None, r, t or None) for c, turns in by_id.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in by_id], "conv_id long")
    found = prefix_trie.prefix_trie(chats(spark, rows + [(None, 0, "user", "No id.")]), ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == trie_by_walking(by_id)


def test_trie_of_nothing(spark):
    nothing = chats(spark, []).where("false")
    assert prefix_trie.prefix_trie(nothing).count() == 0
    (root,) = prefix_trie.prefix_trie(nothing, spark.range(3).toDF("conv_id")).collect()
    assert tuple(root) == (0, 0, None, 3, 0, 1, 0, hashlib.sha256(b"0,1,2").hexdigest())
