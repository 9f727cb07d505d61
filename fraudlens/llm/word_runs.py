"""Find stretches of a text that repeat the same words over and over, and collapse them to one round.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that is at least four periods and six words long and cannot be made
longer. Every run holds a Lyndon word of its period's length that is the
longest one at its start, under the order of the words or under the reverse
order. So the longest Lyndon word at every position is found under both, by the
grouping phase of a suffix sorter, and those that repeat are extended to both
sides by longest common extensions.

Only stretches where every three neighbouring words occur three times or more
in the text can touch a run; the rest of a text is passed over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.repeats import prefix_sums, stretch_hashes

SHORTEST = 6
ROUNDS = 4
GRAM = 3
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def lyndon_ends(ranks: list[int]) -> list[int]:
    """Where the longest Lyndon word that starts at each position ends.

    Positions are grouped by what they are known to start with. The groups are
    taken from the highest to the lowest. Each member hands its word to the
    nearest position before it that is in a lower group: that one's word is now
    known to go on with it, so it rises to a group of its own kind, right above
    its old one. A group's words are final when its turn comes.
    """
    n = len(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group, size = list(ranks), [len(m) for m in members]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    ends = list(range(1, n + 1))
    # The nearest position at or before this one that has not had its turn, counted from 1.
    waiting = list(range(n + 1))
    top = len(members) - 1
    while top >= 0:
        own = [i for i in members[top] if group[i] == top]
        members[top] = []
        for i in own:
            waiting[i + 1] = i
        received: dict[int, int] = {}
        for i in own:
            j = i
            while waiting[j] != j:
                waiting[j] = waiting[waiting[j]]
                j = waiting[j]
            if j:
                j -= 1
                received[j] = received.get(j, 0) + 1
                if ends[i] > ends[j]:
                    ends[j] = ends[i]
        # Those that receive more words rise higher.
        risen: dict[tuple[int, int], int] = {}
        for j in received if len(received) < 2 else sorted(received, key=received.get, reverse=True):
            old = group[j]
            kind = old, received[j]
            if kind not in risen:
                # The last member of a group need not leave it.
                if size[old] == 1:
                    continue
                new = risen[kind] = len(members)
                members.append([])
                size.append(0)
                upper = above[old]
                below.append(old)
                above.append(upper)
                above[old] = new
                below[upper] = new
            new = risen[kind]
            members[new].append(j)
            group[j] = new
            size[new] += 1
            size[old] -= 1
        top = below[top]
    return ends


def _extension(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words after (or before) ``a`` and ``b`` are equal, ``most`` at most."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        if ahead:
            equal = stretch_hashes(sums, a, a + middle) == stretch_hashes(sums, b, b + middle)
        else:
            equal = stretch_hashes(sums, a - middle, a) == stretch_hashes(sums, b - middle, b)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def _stretch_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of the runs in a stretch of word numbers."""
    n = len(words)
    ranks = np.unique(words, return_inverse=True)[1]
    sums = prefix_sums((ranks.astype(np.uint64) + np.uint64(1)) * _FACTORS[0])
    found = []
    for order in (ranks, ranks.max() - ranks):
        start = np.arange(n)
        period = np.array(lyndon_ends(order.tolist())) - start
        # A run of four periods repeats one of its Lyndon words twice more.
        fits = start + 3 * period <= n
        start, period = start[fits], period[fits]
        again = stretch_hashes(sums, start, start + 2 * period) == stretch_hashes(sums, start + period, start + 3 * period)
        start, period = start[again], period[again]
        right = _extension(sums, start, start + period, n - start - period, True)
        left = _extension(sums, start, start + period, start, False)
        found.append(np.stack([start - left, left + period + right, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(SHORTEST, ROUNDS * runs[:, 2])]
    equal = [np.array_equal(words[s : s + m - p], words[s + p : s + m]) for s, m, p in runs.tolist()]
    return runs[np.array(equal, bool)]


def word_runs(words: list[bytes]) -> np.ndarray:
    """Start, length and period of every run, in this order."""
    none = np.zeros((0, 3), np.int64)
    last = dict(zip(words, range(len(words))))
    # Even the shortest run repeats a word five times, or two words six times.
    if len(words) - len(last) < SHORTEST - 1:
        return none
    numbers = np.fromiter(map(last.__getitem__, words), np.int64, len(words))
    size = len(numbers) - GRAM + 1
    grams = sum(numbers[i : i + size].astype(np.uint64) * _FACTORS[i] for i in range(GRAM))
    ordered = np.sort(grams)
    often = ordered[2:][ordered[2:] == ordered[:-2]]
    if not len(often):
        return none
    change = np.diff(np.isin(grams, often).astype(np.int8), prepend=0, append=0)
    found = [none]
    for start, end in zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist()):
        end += GRAM - 1
        if end - start >= SHORTEST:
            found.append(_stretch_runs(numbers[start:end]) + [start, 0, 0])
    return np.unique(np.concatenate(found), axis=0)


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def find_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs``, an array of ``start, length, period`` in this order, and ``collapsed``, the text without repeats.

    Words are split at ASCII white space and joined by one space in
    ``collapsed``. Null and blank texts have no words and no runs. Other columns
    stay; ones named ``runs`` or ``collapsed`` are replaced.
    """

    @F.pandas_udf("starts array<bigint>, lengths array<bigint>, periods array<bigint>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            # Bytes are split at just these characters: space, tab, line feed, vertical tab, form feed, return.
            words = text.encode().split() if text else []
            runs = word_runs(words)
            out.append((*runs.T, b" ".join(collapsed(words, runs)).decode()))
        return pd.DataFrame(out, columns=["starts", "lengths", "periods", "collapsed"])

    runs = F.arrays_zip(
        F.col("__found.starts").alias("start"), F.col("__found.lengths").alias("length"), F.col("__found.periods").alias("period")
    )
    return (
        docs.withColumn("__found", found("text"))
        .withColumns({"runs": runs, "collapsed": F.col("__found.collapsed")})
        .drop("__found")
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: ``n_runs``, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period. Without a run its four columns are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).withColumn("__longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("__longest.start").alias("start"),
        (-F.col("__longest.less")).alias("length"),
        F.col("__longest.period").alias("period"),
        F.floor(-1000 * F.col("__longest.less") / F.col("__longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
