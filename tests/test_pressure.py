"""The pressure rule: hand-made sequences, random sequences and block boundaries.

Every result of the batch fold is compared with a direct sequential model of
the rule written here.
"""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.operators import pressure, scan

SCHEMA = "match_id string, partition int, offset long, team_name string, in_zone boolean, now long, match_clock string"


def model(actions, window_ms=10000, threshold=10):
    """Alerts of one match's actions [(offset, team, in_zone, now)] in order."""
    streak, anchor, team, out = 0, None, None, []
    for off, t, zone, now in actions:
        if not zone:
            streak = 0
            continue
        if team is None or t != team or (window_ms is not None and now - anchor > window_ms):
            streak, anchor, team = 1, now, t
        else:
            streak += 1
        if streak >= threshold:
            out.append(off)
            streak = 0
    return out


def spec(text):
    """Actions from 'A×9@0 b×1@500': A/B in zone, a/b out of zone, 100 ms apart."""
    acts = []
    for part in text.split():
        who, rest = part.split("×")
        n, start = rest.split("@")
        for i in range(int(n)):
            acts.append((who.upper(), who.isupper(), int(start) + 100 * i))
    return acts


CASES = [
    ("A×9@0", []),
    ("A×10@0", [9]),
    ("A×25@0", [9, 19]),
    ("A×9@0 A×1@10000", [9]),
    ("A×9@0 A×1@10001", []),
    ("A×9@0 a×1@900 A×9@1000", []),
    ("A×5@0 b×1@500 A×10@600", [15]),
    ("A×9@0 B×1@900 A×10@1000", [19]),
    ("A×1@0 a×1@100 A×10@9500", []),
    ("A×10@0 A×10@9500", [9]),
    ("A×1@0 A×10@9500", []),
    ("A×10@9500", [9]),
]


def _frame(spark, matches):
    rows = []
    for m, acts in matches.items():
        for i, (team, zone, now) in enumerate(acts):
            rows.append((m, 0, i, "Team " + team, zone, now, "[00:00]"))
    return spark.createDataFrame(rows, SCHEMA)


def _alerts(spark, matches, block_rows=scan.BLOCK_ROWS, expire=True):
    df = _frame(spark, matches)
    folded = (pressure.fold_pressure(df, block_rows=block_rows) if expire
              else pressure.fold_pressure_no_expiry(df, block_rows=block_rows))
    got = {}
    for r in folded.filter("alert").collect():
        got.setdefault(r.match_id, []).append(r.offset)
    return {m: sorted(v) for m, v in got.items()}


@pytest.mark.parametrize("text,want", CASES)
def test_sequences(spark, text, want):
    got = _alerts(spark, {"M": spec(text)})
    assert got.get("M", []) == want


def test_cases_interleaved_and_blocked(spark):
    matches = {f"M{i}": spec(t) for i, (t, _) in enumerate(CASES)}
    for block in (scan.BLOCK_ROWS, 1, 3, 7):
        got = _alerts(spark, matches, block_rows=block)
        for i, (_, want) in enumerate(CASES):
            assert got.get(f"M{i}", []) == want, (block, CASES[i])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("AB"), st.booleans(), st.integers(0, 1500)), min_size=0, max_size=120),
       st.sampled_from([1, 4, 64, scan.BLOCK_ROWS]))
def test_random_sequences(spark, steps, block):
    now, acts = 0, []
    for team, zone, gap in steps:
        now += gap
        acts.append((team, zone, now))
    got = _alerts(spark, {"M": acts}, block_rows=block)
    want = model([(i, t, z, n) for i, (t, z, n) in enumerate(acts)])
    assert got.get("M", []) == want


def test_no_expiry_and_late_times(spark):
    rnd = random.Random(7)
    acts, now = [], 0
    for _ in range(300):
        now += rnd.randint(0, 3000)
        late = now - rnd.randint(0, 60000) if rnd.random() < 0.1 else now
        acts.append((rnd.choice("AAAB"), rnd.random() < 0.8, late))
    got = _alerts(spark, {"M": acts}, block_rows=16)
    assert got.get("M", []) == model([(i, t, z, n) for i, (t, z, n) in enumerate(acts)])
    got = _alerts(spark, {"M": acts}, block_rows=16, expire=False)
    assert got.get("M", []) == model([(i, t, z, n) for i, (t, z, n) in enumerate(acts)], window_ms=None)


def test_state_and_windows(spark):
    df = _frame(spark, {"M": spec("A×12@0 a×1@2000"), "N": spec("b×3@0")})
    folded = pressure.fold_pressure(df)
    states = {r.match_id: r for r in pressure.state(folded).collect()}
    assert (states["M"].streak, states["M"].team, states["M"].anchor_ms, states["M"].alerts,
            states["M"].actions) == (0, "Team A", 0, 1, 13)
    assert states["N"].team is None and states["N"].anchor_ms is None and states["N"].actions == 3
    win = pressure.windows(folded).filter("match_id = 'M'").collect()
    assert {(r.window_partition, r.window_offset, r.anchor_ms) for r in win} == {(0, 0, 0)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("AB"), st.booleans(), st.integers(0, 1500), st.integers(0, 9)), min_size=1, max_size=150),
       st.lists(st.integers(0, 150), max_size=12))
def test_fold_carries_on_between_batches(steps, cuts):
    """Every column equals stepping through the rule, wherever the batches are cut and with late times."""
    state, now, run, latest, rows, want = pressure.PressureState(), 0, 0, None, [], []
    for i, (team, zone, gap, late) in enumerate(steps):
        now += gap
        at = now - 8000 * (late == 9)
        if zone:
            if latest is None or team != state.team or at - latest > 10_000:
                run += 1
            latest = at if latest is None else max(latest, at)
        streak, alert = state.step(zone, team, at, i, 10_000, 4)
        rows.append(("M", run, i, zone, team, at))
        want.append((streak, alert, state.anchor, state.opener))
    frame = pd.DataFrame(rows, columns=["match_id", "run", "offset", "in_zone", "team_name", "now"])
    bounds = sorted({0, len(rows), *(c for c in cuts if c < len(rows))})
    pieces = [frame.iloc[a:b] for a, b in zip(bounds, bounds[1:])]
    got = pd.concat(list(pressure._make_fold(["match_id"], ["offset"], 10_000, 4)(iter(pieces))))
    found = [tuple(None if pd.isna(v) else v for v in r) for r in got[["streak", "alert", "anchor_ms", "window_offset"]].itertuples(index=False)]
    assert found == want
