"""Runs of repeated words against a search of every period, on words made up for the tests."""

from __future__ import annotations

import hashlib
import random

from fraudlens.llm.word_runs import find_runs, lyndon_ends, summarize_runs, word_runs


def _texts() -> list[list[int]]:
    rng = random.Random(6)
    texts = [[], [1], [1] * 5, [1] * 6, [1, 2] * 4, [1, 2] * 3 + [1], [1, 2, 3] * 4 + [1, 2] * 5]
    for _ in range(1500):
        kinds, text, size = rng.randint(1, 5), [], rng.randint(1, 90)
        while len(text) < size:
            text += [rng.randrange(kinds) for _ in range(rng.randint(1, 8))] * rng.choice([1, 1, 2, 4, 5])
        texts.append(text)
    return texts


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_lyndon_words():
    for text in _texts()[:400]:
        ends = []
        for i in range(len(text)):
            end = i + 1
            while end < len(text) and text[end:] > text[i:]:
                end += 1
            ends.append(end)
        assert lyndon_ends(text) == ends


def test_runs():
    for text in _texts():
        assert [tuple(r) for r in word_runs([b"w%d" % w for w in text]).tolist()] == every_run(text)


def test_documents(spark):
    texts = [" \t".join(f"é{w}" for w in text) + "\n" for text in _texts()[:300]]
    texts += [None, " \x0b ", "a a " * 6, texts[6], "long words " * 30_000]
    rows = [(i // 2, text, "r", 1, 2) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, start int, collapsed int").repartition(3)
    expected = []
    for doc_id, text, *_ in rows:
        words = [w for w in (text or "").encode().split()]
        runs = every_run(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        expected.append(
            (
                doc_id,
                len(runs),
                *best,
                best[1] * 1000 // best[2] if runs else None,
                hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest(),
            )
        )
    assert sorted(map(repr, map(tuple, summarize_runs(frame).collect()))) == sorted(map(repr, expected))
    assert summarize_runs(frame.limit(0)).collect() == []
    kept = find_runs(frame.where("text like 'long%'")).first()
    assert (kept.collapsed, [tuple(r) for r in kept.runs], kept.start) == ("long words", [(0, 60_000, 2)], 1)
