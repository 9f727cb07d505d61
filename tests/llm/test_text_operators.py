"""Every text operator against a brute-force version, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from fraudlens.llm import (
    class_model,
    fm_index,
    mixing,
    pieces,
    quality,
    sharding,
    simhash,
    suffix_buckets,
    top_products,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, key string, size int, label string, first int"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 7))) for _ in range(300)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    passage, long = make(90), make(4000)
    texts = [make(rng.randint(1, 250)) + "." for _ in range(20)]
    texts += [f"{make(30)} {passage} {make(20)}." for _ in range(4)]
    texts += [long, long.replace(" ", "\n", 40), texts[3], texts[3], texts[3] + " more", "ab " * 700]
    return [*texts, None, "", " \t\n", "x", "\x00 \x1f a b"]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with null and repeated values, and columns whose names clash with those of the operators."""
    rows = [(i, t, ["b", "a", None][i % 3], "k", i, None, 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i: t or "" for i, t in enumerate(_texts())}


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("most", [4_000, 1])
def test_repeated_strings(docs, texts, monkeypatch, most):
    monkeypatch.setattr(suffix_buckets, "CROWDED", most)
    monkeypatch.setattr(suffix_buckets, "TASK_PASSAGES", 10)
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(t[i : i + 400] for t in data.values() for i in range(len(t) - 399))
    for row in suffix_buckets.remove_repeats(docs).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        assert row.kept == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert (row.n_removed, row.kept_sha256) == (gone.sum(), hashlib.sha256(row.kept).hexdigest())
    left = {r.doc_id: r.text for r in suffix_buckets.without_repeats(docs).collect()}
    assert 22 in left and 26 not in left


@pytest.mark.parametrize("most", [4_000, 1])
def test_pipeline_cuts_repeated_passages_of_fifty_words(spark, monkeypatch, most):
    monkeypatch.setattr(suffix_buckets, "CROWDED", most)
    # Made-up words; the passages are shorter than the byte strings that are cut.
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage, short = words("p", 55), words("s", 49)
    assert len(passage) < suffix_buckets.LENGTH
    texts = [f"{words('a', 60)} {passage}\n{words('b', 9)} é", f"{words('c', 30)} {short} {passage}", f"{short} {words('d', 70)}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()}
    assert left == {0: f"{words('a', 60)} {words('b', 9)} é", 1: f"{words('c', 30)} {short} ", 2: texts[2], 3: None}


def test_texts_are_cut_once(docs):
    plan = suffix_buckets.without_repeats(docs)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("length", [5, 8, 13, 100])
def test_bucket_refinement(length):
    rng = random.Random(length)
    shared = bytes(rng.choices(b"\0ab", k=250))
    passages = [bytes(rng.choices(b"\0ab", k=rng.randint(0, 60))) + shared[i * 9 :] for i in range(12)]
    passages += [b"", b"a", b"\0" * 130, bytes(rng.choices(range(256), k=300))]
    places = [(row, i) for row, p in enumerate(passages) for i in range(len(p) - length + 1)]
    seen = Counter(passages[row][i : i + length] for row, i in places)
    row, offset = suffix_buckets.repeated_starts(passages, length)
    assert list(zip(row.tolist(), offset.tolist())) == [(r, i) for r, i in places if seen[passages[r][i : i + length]] > 1]
    assert suffix_buckets.repeated_starts([b"", b"ab"], length)[0].size == 0


@pytest.mark.parametrize("most", [10_000, 1])
def test_earlier_passages(docs, texts, monkeypatch, most):
    monkeypatch.setattr(fm_index, "MAX_CONTENTS", most)
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = text.encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    rows = fm_index.remove_earlier_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected


def test_backward_search():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 4, 500), 0)
    index = fm_index.FMIndex(text, 5)
    again, low, high = index.search(text, np.arange(490), 5)
    found = Counter(tuple(text[i : i + 5]) for i in range(496))
    counts = np.array([found[tuple(text[i : i + 5])] for i in range(490)])
    assert again.tolist() == np.flatnonzero(counts > 1).tolist()
    assert (high - low).tolist() == counts[again].tolist()


def test_quality_measures(docs, texts):
    for row in quality.judge(docs).select("doc.doc_id", "*").collect():
        text = texts[row.doc_id]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, g in enumerate(grams) if Counter(grams)[g] > 1 for k in range(5)} if len(grams) < 900 else None
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert twice is None or row.n_repeat_words == len(twice)


def test_line_rules(spark):
    good = "A plain sentence stands here, long enough to be read as one."
    more = "Nothing in this other line gives any reason to remove it."
    menu, shout = "Home | About | Contact | Help.", "BUY!! NOW!! CHEAP!! SHOES!!"
    rows = [(1, f"{good}\n{menu}\n{more}", 1), (2, f"{good}\n{shout} {shout}\n{shout} {menu} {shout}", 1), (3, "short.", 1)]
    kept = quality.clean_documents(spark.createDataFrame(rows, "doc_id int, text string, row int")).collect()
    assert [tuple(r) for r in kept] == [(1, f"{good}\n{more}", 1)]


def test_near_duplicates(docs, texts):
    def brute(text: str) -> int:
        words = text.encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert {r.doc_id for r in simhash.one_per_group(docs).collect()} == set(group.values())


def test_long_chain_is_one_component(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    labels = {r.node: r.label for r in simhash.components(pairs).collect()}
    assert labels == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_mix(docs, texts):
    rows = mixing.fair_queue(docs).collect()
    total = sum(r.size for r in rows)
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * total)
    for source, one in sources.items():
        assert one.target <= 2 * one.source_size + 1e-6
        assert abs(sum(r.taken for r in rows if r.source == source) - one.target) <= 1
    assert all(0 <= r.taken <= 2 * r.size and r.size == len(WORD.findall(texts[r.doc_id])) for r in rows)
    again = {r.doc_id: r.taken for r in mixing.fair_queue(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert copies == {r.doc_id: len(r.entries) for r in rows if r.entries}


def test_shards(docs, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    shards, groups = {}, {}
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
        shards.setdefault(r.shard, []).append(r)
        groups.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(s) == 1 for s in groups.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())


def test_smallest_capacity(spark):
    sizes = random.Random(3).choices(range(1, 60), k=80)
    ends = np.cumsum(sizes).tolist()
    cuts = sharding.minimax_cuts(spark.createDataFrame([(e,) for e in ends], "end bigint"), ends[-1], max(sizes), 5)

    def fits(capacity: int) -> bool:
        used, shards = 0, 1
        for size in sizes:
            used, shards = (used + size, shards) if used + size <= capacity else (size, shards + 1)
        return shards <= 5

    most = max(b - a for a, b in zip([0, *cuts], [*cuts, ends[-1]]))
    assert fits(most) and not fits(most - 1)


def test_top_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)) * rng.lognormal(size=(400, 1))
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = top_products.top_products(top_products.scaled_vectors(table), top_products.F.col("vec_id") % 10 == 0, 7)
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 400, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:7]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_coordinate_pruning_loses_nothing():
    rng = np.random.default_rng(4)
    members = np.floor(rng.normal(size=(500, 6)) * 100).astype(np.int64)
    members = members[np.argsort(-(members**2).sum(axis=1))]
    queries = members[:20]
    scores = queries @ members.T
    floor = np.sort(scores, axis=1)[:, -6].astype(float)
    lengths = np.sqrt((queries**2).sum(axis=1))
    hits = top_products.search_bucket(np.arange(20), queries, lengths, floor, np.arange(500), members, 5)
    assert {(q, i) for q, i in zip(*np.nonzero(scores >= floor[:, None])) if q != i} <= {(q, i) for q, _, i in hits.tolist()}


def test_empty_vectors_take_part(spark):
    """An empty vector has product 0 with all others."""
    rows = [(0, []), (1, [1.0, 0.5]), (2, [-1.0]), (3, None), (4, [])]
    vectors = top_products.scaled_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = top_products.top_products(vectors, top_products.F.lit(True)).orderBy("query_id", "rank").collect()
    scores = {r.query_id: [] for r in found}
    for r in found:
        scores[r.query_id].append((r.vec_id, r.score))
    assert scores == {
        0: [(1, 0), (2, 0), (4, 0)],
        1: [(0, 0), (4, 0), (2, -1024 * 1024)],
        2: [(0, 0), (4, 0), (1, -1024 * 1024)],
        4: [(0, 0), (1, 0), (2, 0)],
    }


def test_class_model(docs, texts):
    tokens = {i: [*t.encode().lower().split(), b"\n"] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    count = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    parts = count.total() + len(count) + 1
    for r in class_model.score_documents(docs).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known) == (held[r.doc_id], len(own), sum(w in count for w in own))
        assert r.train_tokens == count.total()
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / parts) for w in own))
        assert r.score < 0


def test_class_model_learns_order(spark):
    """Texts that alternate two kinds of words are likelier under the class model than under single words."""
    rng = random.Random(6)
    text = lambda: " ".join(f"{k}{rng.randint(0, 30)}" for _ in range(40) for k in ("noun", "verb"))
    rows = class_model.score_documents(spark.createDataFrame([(i, text()) for i in range(300)], "doc_id int, text string")).collect()
    held = [r for r in rows if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_rare_words_choose_their_own_class(spark):
    """Rare nouns and verbs of one ending are told apart by their neighbours. All words are made up for the test."""
    rng = random.Random(7)
    fillers = [f"filler{i}" for i in range(5200)] * 5
    rng.shuffle(fillers)
    train = [" ".join(fillers[i : i + 100]) for i in range(0, len(fillers), 100)]
    pick = lambda kind: f"{kind}{rng.randint(0, 20)}"
    rare = {kind: [f"{kind}{i}ish" for i in range(40)] for kind in ("noun", "verb")}
    for i in range(40):
        for _ in range(3):
            train.append(" ".join(f"{pick('noun')} {pick('verb')}" for _ in range(30)))
            train.append(f"{pick('noun')} {rare['verb'][i]} {pick('noun')} {pick('verb')} {rare['noun'][i]} {pick('verb')}")
    right = " ".join(f"noun1 {v} noun2 verb1 {n} verb2" for n, v in zip(rare["noun"], rare["verb"]))
    wrong = " ".join(f"noun1 {n} noun2 verb1 {v} verb2" for n, v in zip(rare["noun"], rare["verb"]))
    free = [i for i in range(20_000) if zlib.crc32(str(i).encode()) % 7 != 2]
    held = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2]
    rows = [*zip(free, train), (held[0], right), (held[1], wrong)]
    scores = {r.doc_id: r.score for r in class_model.score_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert scores[held[0]] > scores[held[1]] + 10


def test_encoding_equals_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for r in pieces.decode_documents(pieces.encode_documents(docs)).collect():
        assert r.token_ids == library.encode(texts[r.doc_id])
        assert r.decoded == texts[r.doc_id]


def test_archives(spark):
    big, other = "é" * 600, "y\r\n\r\nWARC/1.1\r\n" * 90
    rows = [(1, "u", big), (5, None, big), (3, "a\r\nb", big), (7, "u", other), (8, "u", "small"), (9, "u", "small"), (10, "u", None)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, payload string")
    found = {r.page_id: r for r in warc.deduplicated_archives(pages).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 5, 3: 5, 5: None, 7: None, 8: None, 9: None, 10: None}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i].record_type == ("revisit" if i in (1, 3) else "response")


def test_empty_tables(none, spark):
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    results = [
        suffix_buckets.remove_repeats(none),
        suffix_buckets.without_repeats(none),
        fm_index.remove_earlier_passages(none),
        quality.clean_documents(none),
        simhash.near_duplicate_groups(none),
        simhash.one_per_group(none),
        mixing.mixed_documents(none),
        sharding.shard_documents(none),
        class_model.score_documents(none),
        pieces.encode_documents(none),
        top_products.top_products(top_products.scaled_vectors(vectors), top_products.F.lit(True)),
        warc.deduplicated_archives(pages),
    ]
    assert [r.count() for r in results] == [0] * len(results)
