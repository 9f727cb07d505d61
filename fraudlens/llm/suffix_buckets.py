"""Remove long strings of bytes or words that occur more than once, by refining buckets of suffixes.

Passages that may hold a repeated string are dealt by a short gram, their
anchor, so equal strings meet in one task. There all suffixes are put into
buckets by their first eight bytes, or their first word. Each round splits the
buckets by the identifiers of the buckets found further on in the text, so that
strings in one bucket agree on up to twice the length; the new identifiers
serve the next round. A suffix alone in its bucket is unique and takes no
further part. Equal passages are judged once for all their copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm import repeats

LENGTH = 400
# Passages refined together in one task; each is shorter than two strings.
TASK_PASSAGES = 4_000
# An anchor found in more different passages than this is split further, by the first half of each string.
CROWDED = 4_000


def _split(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the keys that occur more than once, and the number of each one's bucket."""
    order = np.argsort(keys)
    change = np.diff(keys[order]) != 0
    alone = np.concatenate(([True], change)) & np.concatenate((change, [True]))
    bucket = np.concatenate(([0], np.cumsum(change)))
    return order[~alone], bucket[~alone]


def repeated_starts(passages: list[bytes], length: int, word: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Passage number and offset of every string of ``length`` bytes, or words, that also starts elsewhere, in order."""
    nowhere = np.zeros(0, np.int64)
    units = [repeats.units_of(repeats.text_bytes(p), word) for p in passages]
    sizes = np.array([len(u) for u in units], np.int64)
    # A unit behind each passage belongs to no bucket, so no string runs on into the next one.
    firsts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(units), np.uint64 if word else np.uint8)
    for first, own in zip(firsts.tolist(), units):
        text[first : first + len(own)] = own
    depth = 1 if word else min(8, length)
    grams = np.zeros(max(0, len(text) - depth), np.uint64)
    for i in range(depth):
        grams = grams << np.uint64(8) | text[i : i + len(grams)]
    room = np.repeat(firsts + sizes, sizes + 1) - np.arange(len(text))
    fits = np.flatnonzero(room[: len(grams)] >= depth)
    if not len(fits):
        return nowhere, nowhere
    found, bucket = _split(grams[fits])
    found = fits[found]
    buckets = np.full(len(text) + length, -1, np.int64)
    while depth < length and len(found):
        buckets[found] = bucket
        step = min(depth, length - depth)
        later = buckets[found + step]
        both = later >= 0
        buckets[found] = -1
        found, keys = found[both], bucket[both] * len(text) + later[both]
        if len(found):
            again, bucket = _split(keys)
            found = found[again]
        depth += step
    found = np.sort(found)
    row = np.searchsorted(firsts, found, "right") - 1
    return row, found - firsts[row]


def _refined_spans(leads: DataFrame, length: int, word: bool) -> DataFrame:
    """``key, start, end``: stretches of repeated strings in passages that occur once as a whole."""
    tasks = max(1, -(-leads.count() // TASK_PASSAGES))

    def refine(frame: pd.DataFrame) -> pd.DataFrame:
        row, offset = repeated_starts(frame["units"].tolist(), length, word)
        # Strings that start next to each other make one stretch.
        opens = np.ones(len(row), bool)
        opens[1:] = (np.diff(row) != 0) | (np.diff(offset) != 1)
        closes = np.append(opens[1:], True)[: len(row)]
        row, low, high = row[opens], offset[opens], offset[closes]
        first = frame["first"].to_numpy()[row]
        spans = pd.DataFrame({"key": frame["key"].to_numpy()[row], "start": first + low, "end": first + high + length})
        return spans[frame["n"].to_numpy()[row] == 1].astype({"start": np.int32, "end": np.int32})

    dealt = leads.select(F.pmod("anchor", F.lit(tasks)).alias("task"), "key", "first", "n", "units")
    return dealt.groupBy("task").applyInPandas(refine, "key bigint, start int, end int")


def _crowded_spans(leads: DataFrame, length: int, word: bool) -> DataFrame:
    """As ``_refined_spans``, for anchors with too many passages for one task.

    Buckets are made by Spark: strings are dealt by the identifiers of their
    halves, so that not even a very common gram gathers its passages in one task.
    """
    shared = repeats.saved(repeats.shared_blocks(leads, word, length), "shared-buckets")
    windows = repeats.window_ids(shared, word, length)
    again = windows.groupBy("front", "back").agg(F.count(F.lit(1)).alias("m")).where("m > 1").select("front", "back")
    again = repeats.saved(again, "equal-suffixes")
    single = repeats.window_ids(shared.where("n = 1"), word, length).join(again, ["front", "back"])
    return single.select("key", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, word: bool = False) -> DataFrame:
    """``key, start, end``: ranges of bytes, or words, made of strings of ``length`` of them that also start elsewhere."""
    runs = repeats.contested_runs(docs, word, length)
    table = repeats.contents(runs)
    settled = runs.select("anchor", "content", "key", "first", "last").join(
        table.where("n > 1").select("anchor", "content"), ["anchor", "content"]
    )
    spans = settled.select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    # Passages with n > 1 are settled; they only take part to meet the others.
    leads = repeats.contested_leads(table)
    spans = spans.union(_refined_spans(leads.where(F.col("choices") <= CROWDED), length, word))
    crowded = leads.where(F.col("choices") > CROWDED)
    return spans if crowded.isEmpty() else spans.union(_crowded_spans(crowded, length, word))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a repeated string of ``length`` bytes, all copies included.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and ``kept``,
    the remaining bytes. Null texts count as empty. A repeated row makes its
    text a repeated one. Texts shorter than ``length`` stay whole.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"]):
                data = repeats.text_bytes(text)
                gone = repeats.removed_mask(len(data), starts, ends)
                kept = data[~gone].tobytes()
                spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                rows.append((len(data), int(gone.sum()), int(spans), hashlib.sha256(kept).hexdigest(), kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return repeats.attach_spans(docs, repeated_spans(docs, length)).mapInPandas(run, columns)


def without_repeats(docs: DataFrame, length: int = LENGTH, word: bool = False) -> DataFrame:
    """Documents with repeated strings cut out of ``text``; those with nothing left are dropped.

    ``length`` counts bytes, or words, which go with the white space behind them.
    A character cut in half goes with the cut. Other columns stay as they were.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        kept = []
        for text, start, end in zip(texts, starts, ends):
            data = repeats.text_bytes(text)
            if word and start is not None:
                begin = np.append(repeats.word_bounds(data)[0], len(data))
                start, end = begin[start], begin[end]
            kept.append(data[~repeats.removed_mask(len(data), start, end)].tobytes().decode("utf-8", "ignore"))
        return pd.Series(kept, dtype=object)

    spans = repeats.packed_spans(repeated_spans(docs, length, word))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key")).join(spans, "key", "left")
    # Spark would cut every text twice, for the filter and for the result, if it were free to repeat the function.
    once = cut.asNondeterministic()
    text = F.when(F.col("starts").isNull(), F.col("doc.text")).otherwise(once("doc.text", "starts", "ends"))
    left = rows.withColumn("left", text).where(F.col("starts").isNull() | (F.length(F.trim("left")) > 0))
    return left.select(*[F.col("left").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
