"""Score texts with a class-based bigram model (Brown clustering by exchange).

Every word belongs to a class. A text's probability is the product of the
class transitions and of each word's share of its class. The exchange step
moves words to the class in which their neighbours are most likely. The most
frequent words settle first, while the others move together with those of the
same ending. Then each of the others moves to the best class for its own
neighbours, and the class tables are counted anew from the texts.

Word counts, classes, transitions and scores cover every training text. Only
tables whose size follows from the parameters below reach the driver or every
task; the classes of all words are a table that is joined to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import saved

CLASSES = 50
# Words that settle first, and endings under which the others start.
OWN_WORDS = 5_000
ENDINGS = 1_000
# Words whose counts and classes every task knows; those of all others are looked up by a join.
KNOWN_WORDS = 50_000
# Added to the class of a token that is still to be looked up.
OPEN = 64
ROUNDS = 6
# The end of a text is a token too; white space cannot be a word.
END = b"\n"
# Tokens counted before a task hands on its counts, and words it remembers.
BLOCK_TOKENS = 4_000_000
REMEMBERED = 500_000


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8").lower().split(), END]


def ending(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word[-3:]) % ENDINGS


class Lookup:
    """Values of some words, found by their hashes."""

    def __init__(self, words: Sequence[int], **values: Sequence[int]):
        order = np.argsort(np.asarray(words, np.int64), kind="stable")
        self.words = np.asarray(words, np.int64)[order]
        self.values = {name: np.asarray(v, np.int64)[order] for name, v in values.items()}

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each code's place in the tables, and whether it is in them."""
        if not len(self.words):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return at, self.words[at] == codes


class Words(dict):
    """Numbers the words a task meets; ``rows`` has each one's hash and ending."""

    def __init__(self):
        self.rows: list[tuple[int, int]] = []

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word)
        self.rows.append((code - ((code >> 63) << 64), ending(word)))
        self[word] = number = len(self.rows) - 1
        return number


def coded_texts(docs: DataFrame) -> DataFrame:
    """Split every text once: ``codes`` has its tokens' hashes and ``ends`` their endings, 8 and 2 bytes each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Words()
        for batch in batches:
            if len(seen) > REMEMBERED:
                seen = Words()
            own = [tokens(t) for t in batch.pop("text")]
            numbers = [np.fromiter(map(seen.__getitem__, words), np.int64, len(words)) for words in own]
            codes, ends = np.array(seen.rows, np.int64).reshape(-1, 2).T
            yield batch.assign(codes=[codes[n].tobytes() for n in numbers], ends=[ends[n].astype(np.int16).tobytes() for n in numbers])

    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text"]
    return docs.mapInPandas(run, ", ".join([*rest, "codes binary", "ends binary"]))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and endings of the tokens of many texts in a row, each ended by its end token."""
    codes, ends, size = [], [], 0
    for batch in batches:
        for code, end in zip(batch["codes"], batch["ends"]):
            codes.append(code)
            ends.append(end)
            size += len(end) // 2
            if size > BLOCK_TOKENS:
                yield np.frombuffer(b"".join(codes), np.int64), np.frombuffer(b"".join(ends), np.int16)
                codes, ends, size = [], [], 0
    if codes:
        yield np.frombuffer(b"".join(codes), np.int64), np.frombuffer(b"".join(ends), np.int16)


def units_of(codes: np.ndarray, ends: np.ndarray, own: Lookup) -> np.ndarray:
    """The clustering unit of each token: a frequent word's own, or that of its ending."""
    at, known = own.find(codes)
    return np.where(known, own.values["unit"][at], OWN_WORDS + ends) if len(own.words) else OWN_WORDS + ends.astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and count ``n`` of every distinct token."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes, _ in _blocks(batches):
            word, n = np.unique(codes, return_counts=True)
            yield pd.DataFrame({"word": word, "n": n})

    counted = texts.select("codes", "ends").mapInPandas(run, "word bigint, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def unit_pairs(texts: DataFrame, own: Lookup) -> DataFrame:
    """How often unit ``b`` follows unit ``a``; the first word of a text follows an end token."""
    size = OWN_WORDS + ENDINGS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes, ends in _blocks(batches):
            units = units_of(codes, ends, own)
            # The last token of a block is an end token, as is the one before every text.
            pair, n = np.unique(np.roll(units, 1) * size + units, return_counts=True)
            yield pd.DataFrame({"a": pair // size, "b": pair % size, "n": n})

    pairs = texts.select("codes", "ends").mapInPandas(run, "a int, b int, n bigint")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


def contexts(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Per unit, how often each class comes before it and after it: units x (2 x classes)."""
    width = 2 * CLASSES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(classes) * width)
        for batch in batches:
            a, b, n = (batch[c].to_numpy() for c in "abn")
            total += np.bincount(b * width + classes[a], n, len(total))
            total += np.bincount(a * width + CLASSES + classes[b], n, len(total))
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells].astype(np.int64)})

    table = np.zeros(len(classes) * width)
    found = pairs.mapInPandas(run, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table[found["cell"]] = found["n"]
    return table.reshape(len(classes), width)


def transitions(table: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Class-to-class counts from the units' following classes."""
    counts = np.zeros((CLASSES, CLASSES))
    np.add.at(counts, classes, table[:, CLASSES:])
    return counts


def gains(counts: np.ndarray) -> np.ndarray:
    """What one neighbour of each kind (class before, class after) adds to the log-likelihood of each class."""
    total = counts.sum(axis=1)
    step = np.log((counts + 1) / (total[:, None] + CLASSES))
    return np.concatenate((step - np.log(total + 1), step.T))


def exchange(table: np.ndarray, classes: np.ndarray, movers: np.ndarray) -> np.ndarray:
    """Move the given units to the class that makes them and their neighbours most likely."""
    best = (table @ gains(transitions(table, classes))).argmax(axis=1)
    return np.where(movers & table.any(axis=1), best, classes)


def word_contexts(texts: DataFrame, frequent: Lookup, classes: np.ndarray) -> DataFrame:
    """Partial counts ``n`` of the classes before and after (``cell``) every word that is no unit of its own."""
    width = 2 * CLASSES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes, ends in _blocks(batches):
            units = units_of(codes, ends, frequent)
            chain, own = classes[units], units >= OWN_WORDS
            words, numbers = np.unique(codes[own], return_inverse=True)
            before, after = np.roll(chain, 1)[own], np.roll(chain, -1)[own]
            # Blocks end with an end token, as does the text before every first word.
            cells = np.concatenate((numbers * width + before, numbers * width + CLASSES + after))
            cells, n = np.unique(cells, return_counts=True)
            yield pd.DataFrame({"word": words[cells // width], "cell": cells % width, "n": n})

    return texts.select("codes", "ends").mapInPandas(run, "word bigint, cell int, n int")


def choose_classes(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """``word, n, class``: every word's count and the best class for its neighbours."""

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        word, cell, n = (rows[c].to_numpy() for c in ("word", "cell", "n"))
        starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        likely = np.add.reduceat(gain[cell] * n[:, None], starts).argmax(axis=1)
        return pd.DataFrame({"word": word[starts], "n": np.add.reduceat(n * (cell < CLASSES), starts), "class": likely})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            # The last word may go on in the next batch.
            last = rows["word"] == rows["word"].iloc[-1] if len(rows) else np.zeros(0, bool)
            held = rows[last]
            if not np.all(last):
                yield best(rows[~last])
        if held is not None and len(held):
            yield best(held)

    return found.repartition("word").sortWithinPartitions("word").mapInPandas(run, "word bigint, n bigint, class int")


def train(texts: DataFrame) -> tuple[Lookup, Lookup, np.ndarray, DataFrame]:
    """The units and the known counts and classes of frequent words, the units' classes, and ``word, n, class`` of all words."""
    own = word_counts(texts).orderBy(F.desc("n"), "word").limit(OWN_WORDS).toPandas()
    frequent = Lookup(own["word"], unit=np.arange(len(own)))
    pairs = saved(unit_pairs(texts, frequent), "unit-pairs")
    classes = np.arange(OWN_WORDS + ENDINGS) % CLASSES
    for i in range(ROUNDS):
        # Half of the units move at a time, so neighbours do not swap places for ever.
        classes = exchange(contexts(pairs, classes), classes, np.arange(len(classes)) % 2 == i % 2)
    gain = gains(transitions(contexts(pairs, classes), classes))
    others = choose_classes(word_contexts(texts, frequent, classes), gain)
    settled = own.assign(**{"class": classes[: len(own)]})
    rows = texts.sparkSession.createDataFrame(settled.values.tolist(), others.schema)
    words = saved(others.union(rows), "word-classes")
    top = words.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toPandas()
    return frequent, Lookup(top["word"], count=top["n"], kind=top["class"]), classes, words


def class_chains(coded: DataFrame, frequent: Lookup, common: Lookup, classes: np.ndarray, words: DataFrame) -> DataFrame:
    """Replace ``codes`` and ``ends`` by ``n_tokens, n_known, logs`` (of the word counts) and ``chain``, a byte for each token's class.

    Words that no training text has take the class of their ending.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for code, end in zip(batch.pop("codes"), batch.pop("ends")):
                code, end = np.frombuffer(code, np.int64), np.frombuffer(end, np.int16)
                at, known = common.find(code)
                chain = (classes[units_of(code, end, frequent)] + OPEN).astype(np.uint8)
                chain[known] = common.values["kind"][at[known]] if known.any() else 0
                counts = common.values["count"][at[known]] if known.any() else np.zeros(0)
                rows.append((len(code), int(known.sum()), np.log10(counts + 1.0).sum(), chain.tobytes(), code[~known]))
            out = pd.DataFrame(rows, columns=["n_tokens", "common", "common_log", "chain", "rare"])
            yield pd.concat([batch, out], axis=1)

    @F.pandas_udf("binary")
    def filled(chains: pd.Series, looked_up: pd.Series) -> pd.Series:
        whole = []
        for data, found in zip(chains, looked_up):
            chain = np.frombuffer(data, np.uint8).copy()
            if found is not None:
                found = np.asarray(found, np.int64)
                chain[np.flatnonzero(chain >= OPEN)[found // CLASSES]] = found % CLASSES
            whole.append((chain % OPEN).tobytes())
        return pd.Series(whole, dtype=object)

    kept = [f for f in coded.schema.fields if f.name not in ("codes", "ends")]
    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    more = "n_tokens bigint, common bigint, common_log double, chain binary, rare array<bigint>"
    numbered = coded.select(F.monotonically_increasing_id().alias("row"), *coded.columns)
    partly = saved(numbered.mapInPandas(run, ", ".join(["row bigint", *rest, more])), "common-classes")
    found = partly.select("row", F.posexplode("rare").alias("at", "word")).join(words, "word")
    rare = found.groupBy("row").agg(
        F.count(F.lit(1)).alias("rare_known"),
        F.sum(F.log10(F.col("n") + 1)).alias("rare_log"),
        F.collect_list(F.col("at").cast("bigint") * CLASSES + F.col("class")).alias("looked_up"),
    )
    return partly.drop("rare").join(rare, "row", "left").select(
        *[f.name for f in kept],
        "n_tokens",
        (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("common_log") + F.coalesce("rare_log", F.lit(0.0))).alias("logs"),
        filled("chain", "looked_up").alias("chain"),
    )


def _moves(chains: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Class before and class of every token. Each text ends with an end token, which also comes before its first word."""
    chain = np.frombuffer(b"".join(chains), np.uint8).astype(np.int64)
    return np.roll(chain, 1), chain


def chain_transitions(chains: DataFrame) -> np.ndarray:
    """Class-to-class counts of texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            before, chain = _moves(batch["chain"])
            total += np.bincount(before * CLASSES + chain, minlength=len(total))
        yield pd.DataFrame({"cell": np.arange(len(total)), "n": total})

    table = np.zeros(CLASSES * CLASSES)
    found = chains.select("chain").mapInPandas(run, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table[found["cell"]] = found["n"]
    return table.reshape(CLASSES, CLASSES)


def score(chains: DataFrame, training: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``train_tokens, base_score`` (smoothed single words) and ``score`` (the class model), both log10."""
    counts = chain_transitions(training)
    kinds = np.zeros(CLASSES)
    per_class = words.groupBy("class").count().toPandas()
    kinds[per_class["class"].to_numpy(int)] = per_class["count"]
    # A word of count c has (c + 1) of these parts of its class; one part is left for unseen words.
    parts = counts.sum(axis=0) + kinds + 1
    step = np.log10((counts + 1) / (counts.sum(axis=1, keepdims=True) + CLASSES)) - np.log10(parts)

    @F.pandas_udf("double")
    def likely(chains: pd.Series) -> pd.Series:
        return pd.Series([step[_moves([c])].sum() for c in chains], dtype=float)

    total = int(counts.sum())
    return chains.select(
        *[c for c in chains.columns if c not in ("logs", "chain")],
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total + kinds.sum() + 1))).alias("base_score"),
        (F.col("logs") + likely("chain")).alias("score"),
    )


def score_documents(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Train on all documents but one fold and score all of them.

    The fold is ``crc32`` of the id's text modulo ``folds``; rows without an id
    are trained on. Returns ``doc_id, held_out, n_tokens, n_known`` and the columns of ``score``.
    Repeated rows count as often as they come. A null text is an empty one,
    which has its end token only. Without training texts every word is unknown.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out
    folded = docs.select("doc_id", F.coalesce(fold, F.lit(False)).alias("held_out"), "text")
    coded = saved(coded_texts(folded), "coded-texts")
    frequent, common, classes, words = train(coded.where("not held_out"))
    chains = saved(class_chains(coded, frequent, common, classes, words), "class-chains")
    return score(chains, chains.where("not held_out"), words)
