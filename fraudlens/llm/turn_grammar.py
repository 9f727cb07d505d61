"""Cheapest repairs of turn sequences, worked out on a grammar that the sequences share.

A conversation is a string of symbols, one per turn: ``s``, ``u``, ``a`` or
``o`` for a complete turn of the system, the user, the assistant or anyone
else, the capital letter for a truncated one, and ``x`` for a turn that has to
go. Re-Pair replaces the most frequent pair of neighbouring symbols by a new
one until no pair occurs twice. Every symbol, old or new, has one matrix: the
cheapest edits that lead from each state of a conversation to each other, and
what they cost. A new symbol's matrix is the min-plus product of its two
parts, so a stretch that many conversations share is worked out once.

The edits are written as a string, the audit: Keep, Rerole, Delete (a turn) and
Insert (an empty one). Of equally cheap audits the least in ASCII order counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

# States: nothing said yet; the system spoke; the user spoke; the assistant spoke.
START, SYSTEM, USER, ASSISTANT = range(4)
# Who may speak next, and the state that leads to: a conversation reads (s?(ua)+)?.
MOVES = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
COMPLETE = (START, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SYMBOLS = "suaoSUAOx"
# Audits up to this length are plain strings; longer ones are pairs of parts that other audits share.
PLAIN = 4096
# Symbols compressed together, which bounds the memory of a task.
GRAMMAR_SYMBOLS = 50_000

Rope = str | tuple  # a string, or (length, left, right)
Best = tuple[int, Rope] | None
Matrix = list[list[Best]]


def _length(rope: Rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def _join(left: Rope, right: Rope) -> Rope:
    length = _length(left) + _length(right)
    if length <= PLAIN:
        return left + right
    if not _length(left) or not _length(right):
        return left or right
    return length, left, right


def _strings(rope: Rope) -> Iterator[str]:
    """The plain strings that make up a rope, in order."""
    open_parts = [rope]
    while open_parts:
        part = open_parts.pop()
        if isinstance(part, str):
            yield part
        else:
            open_parts += part[2], part[1]


def _less(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes before ``b``."""
    if isinstance(a, str) and isinstance(b, str):
        return a < b
    others, rest = _strings(b), ""
    for part in _strings(a):
        while part:
            if not rest:
                rest = next(others, "")
                if not rest:
                    return False
            size = min(len(part), len(rest))
            if part[:size] != rest[:size]:
                return part[:size] < rest[:size]
            part, rest = part[size:], rest[size:]
    return bool(rest or next(others, ""))


def _better(new: tuple[int, Rope], old: Best) -> bool:
    return old is None or new[0] < old[0] or (new[0] == old[0] and _less(new[1], old[1]))


def _row_times(row: list[Best], matrix: Matrix) -> list[Best]:
    out: list[Best] = [None] * 4
    for middle, first in enumerate(row):
        if first:
            for to, then in enumerate(matrix[middle]):
                if then and (out[to] is None or first[0] + then[0] <= out[to][0]):
                    new = first[0] + then[0], _join(first[1], then[1])
                    if _better(new, out[to]):
                        out[to] = new
    return out


def product(left: Matrix, right: Matrix) -> Matrix:
    return [_row_times(row, right) for row in left]


def _insertions() -> Matrix:
    """Any number of inserted turns; after three, every state that can be reached has been."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for n in range(4):
            new = n * INSERT, "I" * n
            if _better(new, out[start][state]):
                out[start][state] = new
            state = MOVES[state].get("u", ASSISTANT)
    return out


INSERTIONS = _insertions()


def _turn(symbol: str) -> Matrix:
    """What may be done with one turn."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    late = TRUNCATED if symbol.isupper() else 0
    for state in range(4):
        out[state][state] = DELETE, "D"
        if symbol != "x":
            for role, to in MOVES[state].items():
                if role == symbol.lower():
                    out[state][to] = late, "K"
                elif role != "s":
                    out[state][to] = late + REROLE, "R"
    return out


TURNS = [product(INSERTIONS, _turn(symbol)) for symbol in SYMBOLS]
NUMBERS = {symbol: i for i, symbol in enumerate(SYMBOLS)}


def re_pair(sequences: list[str]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Rules and the shortened sequences. Rule ``i`` makes symbol ``len(SYMBOLS) + i`` out of two earlier ones."""
    at: list[int] = []
    for sequence in sequences:
        at += map(NUMBERS.__getitem__, sequence)
        at.append(-1)
    after, before = list(range(1, len(at) + 1)), list(range(-1, len(at) - 1))
    found: defaultdict[tuple[int, int], set[int]] = defaultdict(set)
    for i, pair in enumerate(zip(at, at[1:])):
        if min(pair) >= 0:
            found[pair].add(i)
    queue = [(-len(places), pair) for pair, places in found.items() if len(places) > 1]
    heapify(queue)
    rules: list[tuple[int, int]] = []
    while queue:
        count, pair = heappop(queue)
        places = found.get(pair, ())
        if len(places) < 2:
            continue
        if len(places) != -count:
            heappush(queue, (-len(places), pair))
            continue
        new, changed = len(SYMBOLS) + len(rules), set()
        rules.append(pair)
        for i in sorted(found.pop(pair)):
            j = after[i]
            # In a run like "aaa" the second pair is gone once the first has been replaced.
            if at[i] != pair[0] or at[j] != pair[1]:
                continue
            left, right = before[i], after[j]
            if left >= 0 and at[left] >= 0:
                found[at[left], at[i]].discard(left)
                found[at[left], new].add(left)
                changed.add((at[left], new))
            if at[right] >= 0:
                found[at[j], at[right]].discard(j)
                found[new, at[right]].add(i)
                changed.add((new, at[right]))
            at[i], at[j], after[i], before[right] = new, -2, right, i
        for other in changed:
            if len(found[other]) > 1:
                heappush(queue, (-len(found[other]), other))
    short, i = [], 0
    for _ in sequences:
        line = []
        while at[i] >= 0:
            line.append(at[i])
            i = after[i]
        short.append(line)
        i += 1
    return rules, short


def _grammars(sequences: Iterable[str]) -> Iterator[list[tuple[int, str]]]:
    """Pieces of the numbered sequences, so many at a time as are compressed together."""
    batch, size = [], 0
    for number, sequence in enumerate(sequences):
        for start in range(0, max(len(sequence), 1), GRAMMAR_SYMBOLS):
            piece = sequence[start : start + GRAMMAR_SYMBOLS]
            batch.append((number, piece))
            size += len(piece)
            if size >= GRAMMAR_SYMBOLS:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def _paired_up(matrices: list[Matrix]) -> list[Matrix]:
    """A few matrices with the same product. Pairing neighbours keeps long audits balanced and quick to compare."""
    while len(matrices) > 8:
        odd = matrices[len(matrices) & ~1 :]
        matrices = [product(a, b) for a, b in zip(matrices[::2], matrices[1::2])] + odd
    return matrices


def cheapest_repairs(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and audit of every sequence."""
    steps: list[list[Matrix]] = [[] for _ in sequences]
    for batch in _grammars(sequences):
        rules, short = re_pair([piece for _, piece in batch])
        matrices = list(TURNS)
        for left, right in rules:
            matrices.append(product(matrices[left], matrices[right]))
        for (number, _), line in zip(batch, short):
            steps[number] += _paired_up([matrices[symbol] for symbol in line])
    out = []
    for matrices in steps:
        row: list[Best] = [(0, ""), None, None, None]
        for matrix in [*_paired_up(matrices), INSERTIONS]:
            row = _row_times(row, matrix)
        best: Best = None
        for state in COMPLETE:
            if row[state] and _better(row[state], best):
                best = row[state]
        out.append((best[0], "".join(_strings(best[1]))))
    return out
