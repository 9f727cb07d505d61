"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct words of a batch are joined to one text with a suffix array.
Binary search finds the occurrences of every vocabulary piece; each is an edge
from its first position to the one behind it. The edges are sorted by position
and relaxed in that order: an edge extends the encoding of the text before it
if the model would keep the two pieces at the seam apart. This gives the
model's own encoding, because a sequence of pieces is the encoding of its text
exactly if every neighbouring pair is the encoding of the pair's text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from fraudlens.llm.common import remembered

SPACE = "▁"
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Characters of texts encoded at a time, characters of new words indexed at a time, and encoded words remembered.
TEXT_CHARS = 1_000_000
INDEX_CHARS = 100_000
REMEMBERED = 200_000
# Numbers of pieces, and of single characters outside the vocabulary, take this many bits.
BITS = 22
OPEN = (1 << BITS) - 1
BREAK = "\ud800"
# Seams met last are kept in a table with this many bits of places, found by a multiplied key.
SLOT_BITS = 20
SPREAD = 0x1E3779B97F4A7C15


class Vocabulary:
    """Pieces and scores of a merge-based model; small enough to travel with every task."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.name = hashlib.sha256(model.serialized_model_proto()).hexdigest()
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Encode a short text by its definition: merge the best-scored neighbours, leftmost first, until none is left."""
    parts = list(text)
    while True:
        best, at = None, -1
        for i in range(len(parts) - 1):
            score = scores.get(parts[i] + parts[i + 1])
            if score is not None and (best is None or score > best):
                best, at = score, i
        if at < 0:
            return parts
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


class _Seams(dict):
    """Whether two pieces can stand side by side, worked out once per pair.

    A key holds the first piece's number, or ``OPEN`` at the start of a word,
    above the bits of the second.
    """

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __missing__(self, key: int) -> bool:
        first, second = key >> BITS, key & OPEN
        pair = [self.encoder.text(first), self.encoder.text(second)] if first != OPEN else None
        self[key] = found = pair is None or merge("".join(pair), self.encoder.vocabulary.scores) == pair
        return found


def _heads(codes: np.ndarray) -> np.ndarray:
    """The first three characters at every position as one number."""
    padded = np.concatenate((codes, np.zeros(2, codes.dtype))).astype(np.int64)
    return padded[:-2] << 42 | padded[1:-1] << 21 | padded[2:]


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` characters."""
    rank, width = _heads(codes), 3
    while True:
        order = np.argsort(rank)
        if width >= depth:
            return order
        dense = np.empty_like(rank)
        dense[order] = np.concatenate(([0], np.cumsum(np.diff(rank[order]) != 0)))
        later = np.zeros_like(rank)
        later[:-width] = dense[width:] + 1
        rank, width = dense * (int(dense.max()) + 2) + later, width * 2


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = list(vocabulary.ids)
        self.lengths = np.array([len(p) for p in self.pieces])
        self.depth = int(self.lengths.max())
        self.codes = np.zeros((len(self.pieces), self.depth), np.int32)
        for i, piece in enumerate(self.pieces):
            self.codes[i, : len(piece)] = [ord(c) for c in piece]
        self.ids = np.array(list(vocabulary.ids.values()), np.int32)
        head = self.codes[:, :3].astype(np.int64)
        beyond = np.where(np.arange(3) < self.lengths[:, None], head, (1 << 21) - 1)
        self.heads = [h[:, 0] << 42 | h[:, 1] << 21 | h[:, 2] for h in (head, beyond)]
        self.seams = _Seams(self)
        self.met = np.full(1 << SLOT_BITS, -1, np.int64)
        self.fits = np.zeros(1 << SLOT_BITS, bool)
        self.known: dict[str, bytes] = {}

    def _bound(self, text, order, chosen, low, high, upper: bool) -> np.ndarray:
        """Binary search of the chosen pieces at once: first suffix not before, or behind, those starting with the piece."""
        codes, inside = self.codes[chosen], np.arange(self.depth) < self.lengths[chosen, None]
        rows = np.arange(len(chosen))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(order) - 1)
            there = text[order[middle][:, None] + np.arange(self.depth)]
            differ = (there != codes) & inside
            at = differ.argmax(axis=1)
            before = np.where(differ[rows, at], there[rows, at] < codes[rows, at], upper)
            low, high = np.where((low < high) & before, middle + 1, low), np.where((low < high) & ~before, middle, high)
        return low

    def ranges(self, codes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every piece's range of suffixes. The first three characters narrow it down, or settle it."""
        heads = _heads(codes)[order]
        low, high = np.searchsorted(heads, self.heads[0]), np.searchsorted(heads, self.heads[1], side="right")
        chosen = np.flatnonzero((low < high) & (self.lengths > 3))
        padded = np.concatenate((codes, np.zeros(self.depth, np.int32)))
        bounds = [self._bound(padded, order, chosen, low[chosen], high[chosen], upper) for upper in (False, True)]
        low[chosen], high[chosen] = bounds
        return low, high

    def text(self, number: int) -> str:
        return self.pieces[number] if number < len(self.pieces) else chr(number - len(self.pieces))

    def edges(self, codes: np.ndarray, began: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece number of every occurrence, by the end's place in its word, then by end, long pieces first."""
        order = suffix_order(codes, self.depth)
        low, high = self.ranges(codes, order)
        counts = high - low
        piece = np.repeat(np.arange(len(counts)), counts)
        start = order[np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)]
        length = self.lengths[piece]
        end = start + length
        place = end - began[start]
        by_place = np.argsort((place * (len(codes) + 1) + end) * (self.depth + 1) - length)
        return start[by_place], end[by_place], piece[by_place]

    def _relax(self, units: list[str]) -> None:
        # A lone surrogate never comes in a text, so no piece crosses it.
        codes = np.frombuffer((BREAK.join(units) + BREAK).encode("utf-32-le", "surrogatepass"), np.int32)
        sizes = np.array([len(u) + 1 for u in units])
        began = np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts, ends, numbers = self.edges(codes, began)
        # The last piece of the encoding of each beginning; a character outside the vocabulary stands for itself.
        last = np.full(len(codes) + 1, OPEN, np.int64)
        last[1:] = np.where(codes == ord(BREAK), OPEN, len(self.pieces) + codes.astype(np.int64))
        # All words are relaxed at once, place by place.
        steps = np.flatnonzero(np.diff(ends - began[starts])) + 1
        for low, high in zip([0, *steps.tolist()], [*steps.tolist(), len(ends)]):
            end, number = ends[low:high], numbers[low:high]
            chosen = self._longest_fit(last[starts[low:high]] << BITS | number, end)
            last[end[chosen]] = number[chosen]
        self._remember(units, last)

    def _longest_fit(self, keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of the edges to each end, the first whose seam the model keeps."""
        slots = (keys * SPREAD & (1 << 62) - 1) >> 62 - SLOT_BITS
        met = self.met[slots] == keys
        sure = np.flatnonzero(met & self.fits[slots])
        sure = sure[np.diff(ends[sure], prepend=-1) != 0]
        if met.all():
            return sure
        # Seams not met lately matter only before a longer piece that is sure to fit.
        group = np.cumsum(np.diff(ends, prepend=-1) != 0) - 1
        best = np.full(group[-1] + 1, len(ends))
        best[group[sure]] = sure
        done = -1
        for i in np.flatnonzero(~met & (np.arange(len(ends)) < best[group])).tolist():
            if group[i] != done:
                key, slot = int(keys[i]), slots[i]
                self.met[slot], self.fits[slot] = key, self.seams[key]
                if self.fits[slot]:
                    done = group[i]
                    best[done] = i
        return best[best < len(ends)]

    def _remember(self, units: list[str], last: np.ndarray) -> None:
        """Walk all words back from their ends at once and keep their ids."""
        sizes = np.array([len(u) for u in units])
        ends = np.cumsum(sizes + 1) - 1
        used = np.zeros(len(last), bool)
        at, start = ends, ends - sizes
        while len(at):
            used[at] = True
            number = last[at]
            at = at - np.where(number < len(self.pieces), self.lengths[np.minimum(number, len(self.pieces) - 1)], 1)
            at, start = at[at > start], start[at > start]
        places = np.flatnonzero(used)
        numbers = last[places]
        ids = self.ids[np.minimum(numbers, len(self.pieces) - 1)]
        bounds = np.searchsorted(places, ends - sizes, side="right").tolist()
        strange = np.concatenate(([0], np.cumsum(numbers >= len(self.pieces))))
        data, bounds = ids.tobytes(), [*bounds, len(ids)]
        odd = (strange[bounds[1:]] > strange[bounds[:-1]]).tolist()
        for i, unit in enumerate(units):
            if odd[i]:
                self.known[unit] = self._with_bytes(numbers[bounds[i] : bounds[i + 1]])
            else:
                self.known[unit] = data[4 * bounds[i] : 4 * bounds[i + 1]]

    def _with_bytes(self, numbers: np.ndarray) -> bytes:
        """Ids of a word with characters outside the vocabulary, which are written as byte pieces."""
        ids = []
        for number in numbers.tolist():
            outside = number - len(self.pieces)
            ids += [self.ids[number]] if outside < 0 else [self.vocabulary.bytes[b] for b in chr(outside).encode()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [UNITS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.seams) > 2 * REMEMBERED:
            self.seams.clear()
        wanted = set(chain.from_iterable(split))
        if len(self.known) > REMEMBERED:
            self.known = {unit: self.known[unit] for unit in wanted & self.known.keys()}
        fresh, chars = [], 0
        for unit in wanted - self.known.keys():
            fresh.append(unit)
            chars += len(unit) + 1
            if chars > INDEX_CHARS:
                self._relax(fresh)
                fresh, chars = [], 0
        if fresh:
            self._relax(fresh)
        known = self.known
        return [np.frombuffer(b"".join(map(known.__getitem__, units)), np.int32) for units in split]


def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """The worker process's encoder, which remembers words from one task to the next."""
    return remembered(f"encoder {vocabulary.name}", lambda: Encoder(vocabulary))


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of an encoding: pieces and byte pieces joined, the leading space dropped."""
    data = b"".join(map(vocabulary.texts.__getitem__, ids.tolist()))
    return data.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def _parts(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``TEXT_CHARS`` each, so that few texts are unpacked at a time."""
    part = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False)) // TEXT_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if low < high:
            yield batch.slice(low, high - low)


def _extended(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """The batch with a column put last, in place of one of that name."""
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*map(batch.column, names), column], [*names, name])


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``token_ids`` to documents. Null and empty texts get none; repeated rows are encoded alike."""
    vocabulary = Vocabulary(model_file or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches:
            for part in _parts(batch, pc.utf8_length(batch.column("text"))):
                ids = encoder.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield _extended(part, "token_ids", pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))

    return docs.mapInArrow(run, _with(docs, "token_ids", "array<int>"))


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``. A ``▁`` in the original text comes back as a space."""
    vocabulary = Vocabulary(model_file or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, pc.list_value_length(batch.column("token_ids"))):
                lists = part.column("token_ids").to_numpy(zero_copy_only=False)
                yield _extended(part, "decoded", pa.array([decode(ids, vocabulary) for ids in lists], pa.string()))

    return encoded.mapInArrow(run, _with(encoded, "decoded", "string"))


def _with(df: DataFrame, name: str, kind: str) -> str:
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != name]
    return ", ".join([*columns, f"{name} {kind}"])
