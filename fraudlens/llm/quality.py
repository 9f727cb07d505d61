"""Line-first cleaning: judge every line, drop the failures, then judge what is left of the document.

Everything here is a column expression; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import SPACES, words_of

SYMBOLS = "[#*$%&|<>]"
# A word character of any script; a line without one carries no text.
HAS_WORD = r"[^\x20\x09-\x0D]"
# Marks that end a sentence, in Latin and other scripts.
SENTENCE_END = r"[.!?…:;。！？।؟۔]"
# Marks between menu items, as in "Home | About | Contact | Help": three or more, close to each other.
MENU_MARKS = "[|»›•·>]"
ITEM_CHARS = 40
# Phrases of page furniture, in lower case. Licence notices are no furniture: they say how a text may be used.
BOILERPLATE = (
    r"all rights reserved|privacy policy|cookie policy|uses? cookies|terms of (?:use|service)|enable javascript"
    r"|lorem ipsum|click here|sign up for|subscribe to our|share (?:this|on)|skip to (?:main )?content"
    r"|powered by|back to top"
)
# Boilerplate phrases condemn a line of at most this many characters; a long paragraph may mention them.
FURNITURE_CHARS = 200
# A document is rejected if its kept lines hold less than this share of its word characters.
KEPT_SHARE = 0.5


def _without_space(text: Column) -> Column:
    return F.regexp_replace(text, SPACES, "")


def _count(text: Column, pattern: str) -> Column:
    """Number of characters that match a one-character pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def line_passes(line: Column) -> Column:
    """Whether a line reads as text: punctuation, navigation and boilerplate rules. Blank lines pass."""
    length = F.length(line)
    shouted = length - F.length(F.replace(line, F.lit("!!"), F.lit("")))
    punctuation = line.rlike(SENTENCE_END) & (shouted * 20 <= length) & (_count(line, SYMBOLS) * 20 <= length)
    menu = _count(line, MENU_MARKS)
    navigation = (menu >= 3) & (menu * ITEM_CHARS >= length)
    boilerplate = (length <= FURNITURE_CHARS) & F.lower(line).rlike(BOILERPLATE)
    return ~line.rlike(HAS_WORD) | (punctuation & ~navigation & ~boilerplate)


def _window_hashes(words: Column, size: int) -> Column:
    """A hash of every window of ``size`` words, in order."""
    n = F.size(words)
    grams = F.transform(F.sequence(F.lit(0), n - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(n > size, grams).otherwise(F.array().cast("array<bigint>"))


def _tail(array: Column) -> Column:
    return F.slice(array, 2, F.greatest(F.size(array) - 1, F.lit(0)))


def _with_repeats(hashed: DataFrame, size: int) -> DataFrame:
    """Add ``n_repeat_words``: the words covered by windows whose hash (column ``grams``) comes at least twice."""
    repeated = F.size(F.array_distinct("grams")) < F.size("grams")
    sort = F.sort_array(F.transform("grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.withColumn("ordered", F.when(repeated, sort)).drop("grams")
    # Equal hashes now stand side by side; both windows of an equal pair count.
    pairs = F.zip_with("ordered", _tail(F.col("ordered")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    at = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    found = ordered.withColumn("at", F.when(F.col("ordered").isNotNull(), at)).drop("ordered")
    steps = F.zip_with("at", _tail(F.col("at")), lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + step)
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("at")


def judge(docs: DataFrame, window: int = 5) -> DataFrame:
    """Add the cleaned text and the verdict to every document.

    Adds ``clean_text`` (its passing lines), ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed`` and ``kept``. A null text counts
    as empty. Documents under 10 words, or with over a fifth of their words in
    repeated windows, fail before any line rule counts. Repeated rows are
    judged alike.
    """
    own = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("t"))
    split = own.select(
        "doc",
        "t",
        words_of(F.col("t")).alias("words"),
        F.split("t", "\n").alias("lines"),
        F.length(_without_space(F.col("t"))).alias("word_chars"),
    )
    hashed = split.select(
        "doc",
        "word_chars",
        F.size("words").cast("bigint").alias("n_words"),
        _count(F.col("t"), SYMBOLS).alias("n_symbols"),
        F.filter("lines", lambda x: x.rlike(HAS_WORD)).alias("full"),
        F.array_join(F.filter("lines", line_passes), "\n").alias("clean_text"),
        _window_hashes(F.col("words"), window).alias("grams"),
    )
    counted = _with_repeats(hashed, window).select(
        "doc",
        "clean_text",
        "n_words",
        F.col("word_chars").cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    enough = F.length(_without_space(F.col("clean_text"))) >= F.col("word_chars") * KEPT_SHARE
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def clean_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, with their failing lines removed; all other columns as they were."""
    # The row number is not deterministic, which keeps the filter above the measures. Pushed
    # below them, it would hold a copy of their expressions for every use of every one.
    good = judge(docs).withColumn("row", F.monotonically_increasing_id()).where(F.col("kept") & (F.col("row") >= 0))
    return good.select(*[F.col("clean_text").alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
