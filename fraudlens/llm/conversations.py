"""Repair the structure of conversations: an optional system turn, then user and assistant in turns.

A turn's first fault counts: ``blank`` (no visible character), ``duplicate``
(role and text were seen earlier in the conversation) or ``truncated`` (the
last visible character ends no sentence). ``turn_grammar`` finds the cheapest
edits. Rows are taken by turn, nulls first, then by role and text. A null role
or text counts as empty.

A conversation may hold any share of the rows: equal rows are counted before
they are moved, the rows are put in order by ranges, not by conversation, and
then packed into pieces of bounded size. Only one letter per turn of a
conversation comes together in one row, as does the audit of its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import SPACE_CHARS, saved
from fraudlens.llm.turn_grammar import cheapest_repairs

# A piece of a conversation holds at most this many rows, and few rows beyond this many characters.
PIECE_ROWS = 1000
PIECE_CHARS = 1_000_000
# Texts are ordered between tasks by this many characters, so that the sampled ranges stay small.
RANGE_CHARS = 32
SPOKEN = {"u": "user", "a": "assistant"}
PIECE = "conv_id {id}, part int, piece int"


def _judged(conversations: DataFrame) -> DataFrame:
    """One row per different ``conv_id, turn, role, text``, with its number ``n`` and its faults."""
    rows = conversations.select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    rows = saved(rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("n")), "turns")
    rows = rows.withColumn("said", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    # Structs compare nulls as the least values, so a turn without number comes first.
    seen = (
        rows.groupBy(F.col("conv_id").alias("in_conv"), F.col("said").alias("same"))
        .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
    )
    rows = rows.join(seen, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("same")), "left")
    visible = F.rtrim("text", F.lit(SPACE_CHARS))
    initial = F.substring("role", 1, 1)
    blank = F.length(visible) == 0
    again = ~blank & F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    return rows.select(
        "conv_id",
        "turn",
        "role",
        "text",
        "n",
        blank.alias("blank"),
        again.alias("again"),
        (~blank & ~again & ~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("speaker"),
    )


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring rows of a conversation as one row; turns that have to go keep their symbol only."""
    done: list[tuple] = []
    own, piece, rows, chars = None, 0, [], 0

    def close() -> None:
        conv_id, part = own
        speakers, symbols, roles, texts = zip(*rows)
        kept = [i for i, symbol in enumerate(symbols) if symbol[0] != "x"]
        done.append(
            (conv_id, part, piece, "".join(speakers), "".join(symbols), [roles[i] for i in kept], [texts[i] for i in kept])
        )

    names = ["conv_id", "part", "piece", "speakers", "symbols", "roles", "texts"]
    for batch in batches:
        ids = [None if pd.isna(i) else i for i in batch["conv_id"]]
        for conv_id, part, *row in zip(ids, *(batch[c] for c in ("part", "speakers", "symbols", "role", "text"))):
            if rows and ((conv_id, part) != own or len(rows) >= PIECE_ROWS or chars >= PIECE_CHARS):
                close()
                piece, rows, chars = piece + 1, [], 0
            own = conv_id, part
            rows.append(row)
            chars += len(row[-1]) + len(row[1])
        yield pd.DataFrame(done, columns=names)
        done.clear()
    if rows:
        close()
        yield pd.DataFrame(done, columns=names)


def _pieces(judged: DataFrame) -> DataFrame:
    """The conversations' rows in order, packed: ``conv_id, part, piece, speakers, symbols, roles, texts``."""
    gone = F.col("blank") | F.col("again")
    symbol = F.when(gone, "x").when(F.col("cut"), F.upper("speaker")).otherwise(F.col("speaker"))
    copies = F.col("n").cast("int")
    ordered = (
        judged.select(
            "conv_id",
            "turn",
            "role",
            F.when(gone, "").otherwise(F.col("text")).alias("text"),
            F.substring("text", 1, RANGE_CHARS).alias("head"),
            F.repeat("speaker", copies).alias("speakers"),
            F.concat(symbol, F.repeat(F.lit("x"), copies - 1)).alias("symbols"),
        )
        .repartitionByRange("conv_id", "turn", "role", "head")
        .sortWithinPartitions("conv_id", "turn", "role", "head", "text")
        .select("conv_id", F.spark_partition_id().alias("part"), "speakers", "symbols", "role", "text")
    )
    kind = judged.schema["conv_id"].dataType.simpleString()
    columns = f"{PIECE.format(id=kind)}, speakers string, symbols string, roles array<string>, texts array<string>"
    return saved(ordered.mapInPandas(_packed, columns), "conversation-pieces")


def _planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        plans = cheapest_repairs(batch["sequence"].tolist())
        yield pd.DataFrame({"planned": batch["sequence"], "cost": [p[0] for p in plans], "audit": [p[1] for p in plans]})


def _cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each piece's share of the audit, and who speaks next where it begins."""
    for batch in batches:
        out = []
        for conv_id, audit, sequence, parts, pieces, sizes in zip(*(batch[c] for c in batch.columns)):
            conv_id = None if pd.isna(conv_id) else conv_id
            if len(sizes) == 1:
                out.append((conv_id, parts[0], pieces[0], audit, "u"))
                continue
            speaker, at, turn = "u", 0, 0
            for part, piece, size in zip(parts, pieces, sizes):
                start, end, begins = at, turn + size, speaker
                while at < len(audit) and (turn < end or audit[at] == "I"):
                    edit = audit[at]
                    if edit != "D" and not (edit == "K" and sequence[turn] in "sS"):
                        speaker = "a" if speaker == "u" else "u"
                    turn += edit != "I"
                    at += 1
                out.append((conv_id, part, piece, audit[start:at], begins))
        yield pd.DataFrame(out, columns=["conv_id", "part", "piece", "edits", "speaker"])


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        all_roles, all_texts = [], []
        for symbols, roles, texts, edits, speaker in zip(
            *(batch.pop(c) for c in ("symbols", "roles", "texts", "edits", "speaker"))
        ):
            out_roles, out_texts, turn, kept = [], [], 0, 0
            for edit in edits:
                if edit == "I":
                    role, text = SPOKEN[speaker], ""
                else:
                    symbol = symbols[turn]
                    turn += 1
                    if symbol == "x":
                        continue
                    role, text = roles[kept], texts[kept]
                    kept += 1
                    if edit == "D":
                        continue
                    if edit == "R":
                        role = SPOKEN[speaker]
                out_roles.append(role)
                out_texts.append(text)
                if role[:1] != "s":
                    speaker = "a" if speaker == "u" else "u"
            all_roles.append(out_roles)
            all_texts.append(out_texts)
        yield batch.assign(roles=all_roles, texts=all_texts)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's ``role:text`` lines, read piece by piece."""
    own, digest, empty, done = None, None, True, []
    for batch in batches:
        ids = [None if pd.isna(i) else i for i in batch["conv_id"]]
        for conv_id, roles, texts in zip(ids, batch["roles"], batch["texts"]):
            if digest is None or conv_id != own:
                if digest:
                    done.append((own, digest.hexdigest()))
                own, digest, empty = conv_id, hashlib.sha256(), True
            if len(roles):
                digest.update(b"" if empty else b"\n")
                digest.update("\n".join(map("{}:{}".format, roles, texts)).encode())
                empty = False
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        done = []
    if digest:
        yield pd.DataFrame([(own, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def _same_conversation(name: str) -> Column:
    return F.col("conv_id").eqNullSafe(F.col(name))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``conv_id, turn, role, text`` rows; other columns are ignored.

    Returns two tables. The first has one row per conversation: ``gaps`` (turn
    numbers missing between the least and the greatest), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    neighbours, and the ``cost`` and ``audit`` of the repair. The second holds
    the repaired turns, ``roles`` and ``texts``, in pieces ordered by ``part``
    and ``piece``. An empty table gives two empty ones.
    """
    judged = _judged(conversations)
    pieces = _pieces(judged)
    kind = pieces.schema["conv_id"].dataType.simpleString()
    again = F.when(F.col("blank"), 0).when(F.col("again"), F.col("n")).otherwise(F.col("n") - 1)
    turn = F.col("turn")
    counts = judged.groupBy(F.col("conv_id").alias("counted")).agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("bigint").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.sum(again).alias("duplicate"),
        F.sum(F.col("cut").cast("bigint")).alias("truncated"),
    )
    # One letter per turn; the audit is as long.
    order = F.sort_array(F.collect_list(F.struct("part", "piece", "speakers", "symbols")))
    whole = saved(
        pieces.groupBy("conv_id")
        .agg(order.alias("s"))
        .select(
            "conv_id",
            F.array_join("s.speakers", "").alias("speakers"),
            F.array_join("s.symbols", "").alias("sequence"),
            F.col("s.part").alias("parts"),
            F.col("s.piece").alias("pieces"),
            F.transform("s.symbols", F.length).alias("sizes"),
        ),
        "turn-sequences",
    )
    plans = whole.select("sequence").distinct().mapInPandas(_planned, "planned string, cost bigint, audit string")
    planned = saved(whole.join(plans, F.col("sequence") == F.col("planned")).drop("planned"), "turn-repairs")
    report = planned.join(counts, _same_conversation("counted")).select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        (F.length("speakers") - 1 - F.regexp_count("speakers", F.lit("(?=su|ua|au)"))).cast("bigint").alias("illegal"),
        "cost",
        "audit",
    )
    edits = planned.select("conv_id", "audit", "sequence", "parts", "pieces", "sizes").mapInPandas(
        _cut_up, f"{PIECE.format(id=kind)}, edits string, speaker string"
    )
    edits = edits.withColumnsRenamed({"conv_id": "of", "part": "of_part", "piece": "of_piece"})
    here = _same_conversation("of") & (F.col("part") == F.col("of_part")) & (F.col("piece") == F.col("of_piece"))
    repaired = (
        pieces.join(edits, here)
        .select("conv_id", "part", "piece", "symbols", "roles", "texts", "edits", "speaker")
        .mapInPandas(_edited, f"{PIECE.format(id=kind)}, roles array<string>, texts array<string>")
    )
    return report, repaired


def repair_report(conversations: DataFrame) -> DataFrame:
    """The first table of ``repair_conversations`` with ``repaired_sha256``, a digest of the repaired conversation.

    The digest covers ``role:text`` lines joined by line feeds. It has to read
    a conversation in order, so one task reads each, a piece at a time.
    """
    report, repaired = repair_conversations(conversations)
    kind = repaired.schema["conv_id"].dataType.simpleString()
    digests = (
        repaired.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
        .mapInPandas(_digests, f"conv_id {kind}, repaired_sha256 string")
        .withColumnRenamed("conv_id", "digested")
    )
    return report.join(digests, _same_conversation("digested")).drop("digested")
