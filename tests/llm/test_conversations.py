"""Conversation repair against a shortest-path search, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from fraudlens.llm import turn_grammar
from fraudlens.llm.conversations import repair_conversations, repair_report
from fraudlens.llm.turn_grammar import DELETE, INSERT, MOVES, REROLE, SYMBOLS, TRUNCATED, cheapest_repairs

SCHEMA = "part int, conv_id bigint, turn bigint, role string, text string, edits string"


def shortest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cost, audit and lines of the repair of ``role, text, symbol`` turns: always the cheapest open path goes on."""
    paths, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(paths)
        if at == len(turns) and state in (0, 3):
            return cost, audit, list(lines)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        names = {"u": "user", "a": "assistant"}
        for role, to in MOVES[state].items():
            if role != "s":
                heapq.heappush(paths, (cost + INSERT, audit + "I", at, to, (*lines, f"{names[role]}:")))
        if at < len(turns):
            said, text, symbol = turns[at]
            heapq.heappush(paths, (cost + DELETE, audit + "D", at + 1, state, lines))
            late = TRUNCATED if symbol.isupper() else 0
            for role, to in MOVES[state].items() if symbol != "x" else ():
                if role == symbol.lower():
                    heapq.heappush(paths, (cost + late, audit + "K", at + 1, to, (*lines, f"{said}:{text}")))
                if role != "s":
                    heapq.heappush(paths, (cost + late + REROLE, audit + "R", at + 1, to, (*lines, f"{names[role]}:{text}")))


def test_cheapest_repairs(monkeypatch):
    rng = random.Random(3)
    sequences = ["".join(rng.choices(SYMBOLS, k=rng.randint(0, 9))) for _ in range(500)] + ["ua" * 40, "u" * 30, "x" * 30]
    expected = [shortest([("", "", s) for s in sequence])[:2] for sequence in sequences]
    assert cheapest_repairs(sequences) == expected
    # Audits in parts, and sequences cut between grammars.
    monkeypatch.setattr(turn_grammar, "PLAIN", 5)
    monkeypatch.setattr(turn_grammar, "GRAMMAR_SYMBOLS", 11)
    assert cheapest_repairs(sequences) == expected


def _conversations() -> list[tuple]:
    """Some short ones with every fault, and one that holds most rows."""
    rng = random.Random(4)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", None], ["Yes.", "No?", "so", " \t", "", None, "é!\n", "x " * 50 + "."]
    rows = []
    for conv_id in [*range(60), None]:
        for turn in range(rng.randint(1, 8)):
            row = conv_id, rng.choice([turn, turn, turn + 1, None]), rng.choice(roles), rng.choice(texts)
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(99, i, ["user", "assistant"][i % 2 if i % 97 else 0], f"{i}." if i % 31 else "cut off") for i in range(2600)]
    rng.shuffle(rows)
    return rows


def test_repair(spark):
    rows = _conversations()
    # Column names of the operator's own must not matter.
    frame = spark.createDataFrame([(1, *row, "z") for row in rows], SCHEMA).repartition(3)
    got = {row.conv_id: row.asDict() for row in repair_report(frame).collect()}
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    assert got.keys() == grouped.keys()
    for conv_id, turns in grouped.items():
        turns.sort(key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))
        seen, judged = set(), []
        for _, _, role, text in turns:
            visible = text.rstrip(" \t\n\x0b\f\r")
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
            seen.add((role, text))
            speaker = role[:1] if role[:1] in ("s", "u", "a") else "o"
            judged.append((role, text, fault, speaker))
        symbols = [(r, t, "x" if f in ("blank", "duplicate") else s.upper() if f else s) for r, t, f, s in judged]
        cost, audit, lines = shortest(symbols)
        numbers = {n for known, n, _, _ in turns if known}
        assert got[conv_id] == {
            "conv_id": conv_id,
            "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{name: sum(f == name for _, _, f, _ in judged) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[3] + b[3] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        }, conv_id


def test_repaired_turns_and_empty_table(spark):
    rows = [(1, 7, 0, "user", "Hi.", ""), (1, 7, 1, "user", "Hello.", "")]
    _, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [(r.roles, r.texts) for r in repaired.collect()] == [(["user", "assistant"], ["Hi.", "Hello."])]
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
