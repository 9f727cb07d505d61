"""Remove word passages that appeared earlier, found with compressed FM-indexes.

Passages that may match are dealt to shards by their anchor, so equal passages
meet in one shard. A shard is indexed as a Burrows-Wheeler transform in a
wavelet tree of packed bits; its passages are then streamed against the index
by backward search, and windows that also start earlier are reported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm import repeats

WORDS = 20
# Bytes of text per index; a shard with more is indexed in several parts, never splitting an anchor's passages.
INDEX_BYTES = 6_000_000
# Anchors found in more different contents than this are settled by counting single windows instead.
MAX_CONTENTS = 10_000


class PackedBits:
    """A bit vector with constant-time counts of ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1])).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below).astype(np.int64)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Order of all suffixes by their first ``depth`` symbols or more, sorting on ranks of twice the length each round."""
    rank, step = text.astype(np.int64), 1
    while True:
        later = np.zeros(len(rank), np.int64)
        later[:-step] = rank[step:] + 1
        pair = rank * (int(rank.max()) + 2) + later
        order = np.argsort(pair, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(np.diff(pair[order]) != 0)))
        rank = np.empty_like(rank)
        rank[order] = fresh
        step *= 2
        if fresh[-1] == len(rank) - 1 or step >= min(depth, len(rank)):
            return order


class FMIndex:
    """Backward search for strings of up to ``depth`` symbols in a text of numbered symbols; symbol 0 ends every passage."""

    def __init__(self, text: np.ndarray, depth: int):
        self.order = suffix_array(text, depth)
        size = int(text.max()) + 1
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        level = text[self.order - 1]
        self.levels = []
        for shift in reversed(range(max(1, (size - 1).bit_length()))):
            bits = (level >> shift & 1).astype(bool)
            self.levels.append((shift, PackedBits(bits), int(len(bits) - bits.sum())))
            level = np.concatenate((level[~bits], level[bits]))
        symbols = np.arange(size)
        self.bases = self._descend(symbols, np.zeros(size, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bounds after putting a symbol before the matched string."""
        return self.starts[symbols] + self._descend(symbols, at) - self.bases[symbols]

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the strings of ``length`` symbols at the given starts of ``text`` occur again, and their suffix ranges."""
        found = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        for i in reversed(range(length)):
            symbols = text[starts[found] + i]
            low, high = self.extend(symbols, low), self.extend(symbols, high)
            # What occurs once will not occur more often when it grows.
            again = high - low > 1
            found, low, high = found[again], low[again], high[again]
        return found, low, high


def earlier_windows(passages: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also start in an earlier passage or earlier in their own: passage number and offset."""
    sizes = np.array([len(p) for p in passages])
    codes = np.unique(np.concatenate(passages), return_inverse=True)[1] + 1
    firsts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum() + len(sizes)), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    text[np.arange(len(codes)) + owner] = codes
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = firsts[owner] + offset
    index = FMIndex(text, length)
    many, low, high = index.search(text, starts, length)
    low, back = np.unique(low, return_inverse=True)
    if not len(low):
        return owner[:0], offset[:0]
    bounds = np.empty(2 * len(low), np.int64)
    bounds[::2] = low
    bounds[1::2][back] = high
    earliest = np.minimum.reduceat(np.append(index.order, len(text)), bounds)[::2]
    found = many[earliest[back] < starts[many]]
    return owner[found], offset[found]


def _search_shards(leads: DataFrame, length: int) -> DataFrame:
    """``key, start, end`` of windows that also start earlier, searched shard by shard."""

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "key", "first"], na_position="first", ignore_index=True)
        row, offset = earlier_windows([repeats.units_of(repeats.text_bytes(u), True) for u in frame["units"]], length)
        start = (frame["first"].to_numpy()[row] + offset).astype(np.int32)
        return pd.DataFrame({"key": frame["key"].to_numpy()[row], "start": start, "end": start + length})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["units"].str.len().sum())
            if size > INDEX_BYTES:
                frame = pd.concat(held, ignore_index=True)
                # The last anchor may go on in the next batch.
                whole = frame["anchor"] != frame["anchor"].iloc[-1]
                if whole.any():
                    yield search(frame[whole])
                held = [frame[~whole]]
                size = int(held[0]["units"].str.len().sum())
        if held and len(frame := pd.concat(held, ignore_index=True)):
            yield search(frame)

    dealt = leads.select("anchor", "doc_id", "key", "first", "units").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInPandas(run, "key bigint, start int, end int")


def earlier_spans(docs: DataFrame, length: int = WORDS) -> DataFrame:
    """``key, start, end``: word ranges made of windows whose words also start earlier."""
    runs = repeats.contested_runs(docs, True, length)
    table = repeats.contents(runs)
    later = runs.select("anchor", "content", "key", "first", "last").join(
        table.where("n > 1").select("anchor", "content", F.col("lead.key").alias("lead_key"), F.col("lead.first").alias("lead_first")),
        ["anchor", "content"],
    )
    later = later.where((F.col("key") != F.col("lead_key")) | (F.col("first") != F.col("lead_first")))
    whole = later.select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    leads = repeats.contested_leads(table)
    searched = _search_shards(leads.where(F.col("choices") <= MAX_CONTENTS), length)
    crowded = leads.where(F.col("choices") > MAX_CONTENTS)
    windows = repeats.saved(repeats.window_ids(repeats.shared_blocks(crowded, True, length), True, length), "crowded-windows")
    place = F.struct("doc_id", "key", "start")
    first = windows.groupBy("front", "back").agg(F.min(place).alias("lead"), F.count(F.lit(1)).alias("m")).where("m > 1")
    again = windows.join(first.select("front", "back", "lead"), ["front", "back"]).where(place != F.col("lead"))
    return whole.union(searched).union(again.select("key", "start", (F.col("start") + length).alias("end")))


def remove_earlier_passages(docs: DataFrame, length: int = WORDS) -> DataFrame:
    """Remove words covered by a window of ``length`` words that also starts earlier.

    Earlier means a smaller ``doc_id`` (null first) or an earlier start in the
    same document. Returns ``doc_id, n_words, n_removed, kept_sha256`` and
    ``kept``, the other words joined by spaces. Null texts have no words. Fully
    repeated rows count as one document and are returned alike.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"]):
                words = (text or "").encode("utf-8").split()
                gone = repeats.removed_mask(len(words), starts, ends)
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                rows.append((len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8")))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_words bigint, n_removed bigint, kept_sha256 string, kept string"
    return repeats.attach_spans(docs, earlier_spans(docs, length)).mapInPandas(run, columns)
