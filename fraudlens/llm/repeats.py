"""Find repeated windows of texts without comparing or shuffling every position.

A text is a sequence of units, bytes or words. Every window of ``window`` units
has an anchor: the short gram in it with the smallest hash. Equal windows have
equal anchors, and neighbouring windows mostly share one, so a text shrinks to
few *runs*: stretches of window starts with one anchor. Only runs whose anchor
occurs again are looked at further. Runs with the same content are judged
together by counting; the different contents of one anchor are left to the
caller, which gets their units.

Documents are addressed by ``key``, a hash of id and text, so rows that repeat
an id stay apart; fully repeated rows share a key and are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import forget, saved

_STEP = 0x9E3779B97F4A7C15
_POSITION = np.uint64((1 << 31) - 1)
# Powers that a worker process keeps; longer texts get their own.
_KEPT_POWERS = 1 << 18
_powers: list[np.ndarray] = []


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTES = _mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_STEP))


_SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def text_bytes(text: str | bytes | None) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8") if isinstance(text, str) else text or b"", np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte behind it; words are split at ASCII white space."""
    outside = np.ones(len(data) + 2, np.int8)
    outside[1:-1] = _SPACES[data]
    change = np.diff(outside)
    return np.flatnonzero(change == -1), np.flatnonzero(change == 1)


def units_of(data: np.ndarray, word: bool) -> np.ndarray:
    """The bytes themselves, or one hash per word."""
    return stretch_hashes(prefix_sums(data), *word_bounds(data)) if word else data


def _power_tables(n: int) -> list[np.ndarray]:
    """The first ``n`` powers, at least, of the hash's base and of its inverse."""
    if n <= _KEPT_POWERS and _powers:
        return _powers
    tables = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        steps = np.full(max(n, _KEPT_POWERS), base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    if n <= _KEPT_POWERS:
        _powers.extend(tables)
    return tables


def prefix_sums(units: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which the hash of any stretch follows."""
    n = len(units)
    values = _BYTES[units] if units.dtype == np.uint8 else units
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_tables(n + 1)[0][:n], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def _sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    n = len(keys)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchor_runs(sums: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """First and last window start of every run, its anchor's hash and its anchor's position."""
    gram, n = window // 4, len(sums) - 1
    if n < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64))
    starts = np.arange(n - gram + 1)
    hashes = stretch_hashes(sums, starts, starts + gram)
    # The position in the low bits makes the leftmost of equal grams the anchor.
    keys = (hashes & ~_POSITION) | starts.astype(np.uint64)
    at = (_sliding_min(keys, window - gram + 1) & _POSITION).astype(np.int64)
    cuts = np.flatnonzero(at[1:] != at[:-1]) + 1
    first = np.concatenate(([0], cuts))
    last = np.concatenate((cuts, [len(at)])) - 1
    return first, last, hashes[at[first]], at[first]


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def _gathered(batches: Iterator[pd.DataFrame], word: bool, window: int) -> Iterator[pd.DataFrame]:
    """Anchor, document and first window start of every run, some 100,000 at a time."""
    forget()
    names, parts, rows = ["anchor", "key", "first"], [], 0
    for batch in batches:
        for key, text in zip(batch["key"].tolist(), batch["text"]):
            first, _, anchor, _ = anchor_runs(prefix_sums(units_of(text_bytes(text), word)), window)
            parts.append((anchor.view(np.int64), np.full(len(first), key), first.astype(np.int32)))
            rows += len(first)
            if rows > 100_000:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))
                parts, rows = [], 0
    if rows:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))


def _described(batch: pd.DataFrame, word: bool, window: int) -> pd.DataFrame:
    """The ``chosen`` runs of a batch of documents, with the spanned text of the earliest run of each content."""
    parts = []
    for row, (text, chosen) in enumerate(zip(batch["text"], batch["chosen"])):
        data = text_bytes(text)
        begin, end = word_bounds(data) if word else (None, None)
        sums = prefix_sums(units_of(data, word))
        keep = np.isin((found := anchor_runs(sums, window))[0], chosen)
        first, last, anchor, at = (column[keep] for column in found)
        content = stretch_hashes(sums, first, last + window)
        low, high = (begin[first], end[last + window - 1]) if word else (first, last + window)
        parts.append((np.full(len(first), row), anchor.view(np.int64), content.view(np.int64), first, last, at - first, low, high))
    names = ["row", "anchor", "content", "first", "last", "lead_in", "low", "high"]
    out = pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))
    for name in ("doc_id", "key"):
        out[name] = batch[name].to_numpy()[out["row"]]
    # Only the earliest run of a content is read again, so the others need no text.
    out = out.sort_values(["doc_id", "key", "first"], na_position="first", ignore_index=True)
    earliest = np.flatnonzero(~out.duplicated(["anchor", "content"]))
    units = np.full(len(out), None, object)
    row, texts = -1, batch["text"].tolist()
    for i, own, low, high in zip(earliest.tolist(), *(out[c].to_numpy()[earliest].tolist() for c in ("row", "low", "high"))):
        if own != row:
            row, data = own, texts[own].encode("utf-8")
        units[i] = data[low:high]
    return out.assign(units=units).astype({"doc_id": batch["doc_id"].dtype})


def contested_runs(docs: DataFrame, word: bool, window: int) -> DataFrame:
    """All runs whose anchor occurs at least twice.

    Returns ``anchor, content`` (hash of all units the run spans), ``doc_id,
    key, first, last, lead_in`` (units before the anchor) and ``units``, the
    spanned text as binary (null on runs that cannot be the earliest of their content).
    """
    documents = keyed(docs)
    columns = f"anchor bigint, content bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, key bigint, first int, last int, lead_in int, units binary"
    names = [c.split()[0] for c in columns.split(", ")]

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _described(batch, word, window)[names]

    runs = documents.select("key", "text").mapInPandas(lambda b: _gathered(b, word, window), "anchor bigint, key bigint, first int")
    # Saved, so that the join shuffles both sides anew and can split the runs of a very common anchor.
    common = saved(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    chosen = runs.join(common, "anchor").groupBy("key").agg(F.collect_set("first").alias("chosen"))
    return saved(documents.join(chosen, "key").mapInPandas(spans, columns), "contested-runs")


def contents(runs: DataFrame) -> DataFrame:
    """One row per anchor and content: the number of runs ``n`` and the ``lead``, the earliest one with its text."""
    # Fully repeated rows share id, key and position, and one of them may come without text.
    earliest = F.min(F.when(F.col("units").isNotNull(), F.struct("doc_id", "key", "first", "last", "lead_in", "units")))
    return saved(runs.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), earliest.alias("lead")), "run-contents")


def contested_leads(table: DataFrame) -> DataFrame:
    """The earliest run of each content whose anchor is found in several: ``choices`` is their number."""
    choices = table.groupBy("anchor").agg(F.count(F.lit(1)).alias("choices")).where("choices > 1")
    # Saved, so that the join shuffles both sides anew and can split an anchor with very many contents.
    return table.join(saved(choices, "contested-anchors"), "anchor").select("anchor", "choices", "content", "n", "lead.*")


# Windows that start this close to each other, counted back from the anchor, form a block.
BLOCK = 16


def shared_blocks(runs: DataFrame, word: bool, window: int) -> DataFrame:
    """Add ``blocks``: the blocks of each run whose common units occur in another run too.

    All windows of a block share all but a few units. Where these occur once,
    no window of the block occurs again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for i, (packed, lead_in) in enumerate(zip(batch["units"], batch["lead_in"])):
                sums = prefix_sums(units_of(text_bytes(packed), word))
                last = len(sums) - 1 - window
                block = np.arange((lead_in - last) // BLOCK, lead_in // BLOCK + 1)
                start = lead_in - block * BLOCK
                core = stretch_hashes(sums, start, start + window - BLOCK + 1)
                parts.append((np.full(len(block), i), block, core.view(np.int64)))
            if parts:
                row, block, core = (np.concatenate(c) for c in zip(*parts))
                own = batch[["anchor", "content"]].iloc[row].reset_index(drop=True)
                yield own.assign(block=block.astype(np.int32), core=core)

    cores = runs.select("anchor", "content", "lead_in", "units").mapInPandas(run, "anchor bigint, content bigint, block int, core bigint")
    again = saved(cores.groupBy("core").agg(F.count(F.lit(1)).alias("m")).where("m > 1").select("core"), "cores")
    blocks = cores.join(again, "core").groupBy("anchor", "content").agg(F.collect_set("block").alias("blocks"))
    return runs.join(blocks, ["anchor", "content"])


def window_ids(runs: DataFrame, word: bool, window: int) -> DataFrame:
    """Every single window of the runs' ``blocks``: ``front, back, doc_id, key, start, n``.

    ``front`` and ``back`` are the identifiers of the window's halves: all
    windows that start alike are in one bucket, which the identifier found half
    a window further on splits into buckets of equal windows.
    """
    half = window // 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for i, (packed, lead_in, blocks) in enumerate(zip(batch["units"], batch["lead_in"], batch["blocks"])):
                sums = prefix_sums(units_of(text_bytes(packed), word))
                starts = np.arange(len(sums) - window)
                starts = starts[np.isin((lead_in - starts) // BLOCK, blocks)]
                front = stretch_hashes(sums, starts, starts + half).view(np.int64)
                back = stretch_hashes(sums, starts + half, starts + window).view(np.int64)
                parts.append((np.full(len(starts), i), front, back, starts))
                if len(parts) == 1000 or i + 1 == len(batch):
                    row, front, back, starts = (np.concatenate(c) for c in zip(*parts))
                    own = batch[["doc_id", "key", "first", "n"]].iloc[row].reset_index(drop=True)
                    own["start"] = (own.pop("first") + starts).astype(np.int32)
                    yield own.assign(front=front, back=back)
                    parts = []

    kind = runs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, key bigint, n bigint, start int, front bigint, back bigint"
    return runs.select("doc_id", "key", "first", "n", "lead_in", "blocks", "units").mapInPandas(run, columns)


def packed_spans(spans: DataFrame) -> DataFrame:
    """One row per document with spans: ``key, starts, ends``."""
    packed = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("s"))
    return packed.select("key", F.col("s.start").alias("starts"), F.col("s.end").alias("ends"))


def attach_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Documents with ``starts`` and ``ends``, the unit ranges to remove (null: none)."""
    return keyed(docs).join(packed_spans(spans), "key", "left")


def removed_mask(n: int, starts: np.ndarray | None, ends: np.ndarray | None) -> np.ndarray:
    """Which of ``n`` units lie in one of the ranges."""
    if starts is None:
        return np.zeros(n, bool)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change)[:n] > 0
