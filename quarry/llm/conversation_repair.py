"""Cheapest repair of damaged conversations.

A sound conversation is one optional system turn and then pairs of user and
assistant turns. Each turn may be kept (K), given another role (R) or deleted (D),
and empty turns may be inserted (I). Every kind of turn is a min-plus matrix over
the states of that grammar, whose entries hold the least cost and the edits behind
it. Turn sequences repeat, within conversations and between them, so frequent pairs
of symbols are replaced by rules (Re-Pair), the matrix of each rule is computed once
from those of its two parts, and all conversations of a stretch share them.

Matrices may be multiplied in any grouping. So turns are sorted over the whole
table and a conversation of any length may lie on many tasks; the few pieces cut by
their borders are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_library, write_version

KEEP, RELABEL, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn of a role, for each state that allows it.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Pairs of neighbouring role initials that need no repair.
SOUND_PAIRS = ("su", "ua", "au")
#: Turns whose symbols share one set of rules.
STRETCH = 1 << 17
#: A pair of symbols becomes a rule if it occurs at least this often in a stretch.
RULE_USES = 64
_PRIME = (1 << 61) - 1
_SPACE = " \\t\\n\\u000B\\f\\r"


class Rope:
    """A string of edits made of two shorter ones, with a hash to skip equal parts when two are compared."""

    __slots__ = ("text", "parts", "length", "hash", "shift")

    def __init__(self, text: str = "", parts: tuple[Rope, Rope] | None = None):
        self.text, self.parts = text, parts
        if parts:
            a, b = parts
            self.length, self.shift = a.length + b.length, a.shift * b.shift % _PRIME
            self.hash = (a.hash * b.shift + b.hash) % _PRIME
        else:
            self.length, self.shift = len(text), pow(256, len(text), _PRIME)
            self.hash = int.from_bytes(text.encode(), "big") % _PRIME

    def __add__(self, other: Rope) -> Rope:
        return Rope(parts=(self, other)) if self.length and other.length else other if other.length else self

    def __str__(self) -> str:
        out, stack = [], [self]
        while stack:
            rope = stack.pop()
            stack += rope.parts[::-1] if rope.parts else ()
            out.append(rope.text)
        return "".join(out)

    def __lt__(self, other: Rope) -> bool:
        left, right = [self], [other]
        while left and right:
            a, b = left.pop(), right.pop()
            if a.length == b.length and a.hash == b.hash:
                continue
            if a.parts and (a.length >= b.length or not b.parts):
                left += a.parts[::-1]
                right.append(b)
            elif b.parts:
                right += b.parts[::-1]
                left.append(a)
            else:
                common = min(a.length, b.length)
                if a.text[:common] != b.text[:common]:
                    return a.text < b.text
                left += [Rope(a.text[common:])] if a.length > common else []
                right += [Rope(b.text[common:])] if b.length > common else []
        return bool(right)


#: Least cost and edits from each state to each other; None where no edits lead there.
Row = list[tuple[int, Rope] | None]


def times(row: Row, matrix: list[Row]) -> Row:
    """Cheapest ways through a matrix after those of ``row``; of equal cost, the first in ASCII order.

    Edits of equal cost over the same turns are never a beginning of one another,
    since each letter has a fixed cost. So the first in order stays first whatever follows.
    """
    out: Row = []
    for to in range(4):
        ways = [(row[k][0] + matrix[k][to][0], k) for k in range(4) if row[k] and matrix[k][to]]
        least = min(ways, default=(0, 0))[0]
        found = [row[k][1] + matrix[k][to][1] for cost, k in ways if cost == least]
        out.append((least, min(found)) if found else None)
    return out


def _insertions() -> list[Row]:
    matrix: list[Row] = [[(0, Rope()) if a == b else None for b in range(4)] for a in range(4)]
    for state in range(4):
        at, edits = state, ""
        for _ in range(2):
            at, edits = (ASSISTANT if at == USER else USER), edits + "I"
            if at != state:
                matrix[state][at] = (INSERT * len(edits), Rope(edits))
    return matrix


INSERTIONS = _insertions()


def turn_matrix(symbol: int) -> list[Row]:
    """Edits of one turn, after any insertions. Symbol 0 must go; others are 1 + 2 * role + cut short."""
    matrix: list[Row] = [[(DELETE, Rope("D")) if a == b else None for b in range(4)] for a in range(4)]
    if symbol:
        role, extra = "sua?"[(symbol - 1) // 2], CUT_SHORT * ((symbol - 1) % 2)
        for new in "ua":
            for state, to in NEXT[new].items():
                matrix[state][to] = min(matrix[state][to] or (99, Rope()), (RELABEL + extra, Rope("R")))
        for state, to in NEXT.get(role, {}).items():
            matrix[state][to] = (KEEP + extra, Rope("K"))
    return [times(row, matrix) for row in INSERTIONS]


class Rules:
    """Re-Pair rules of many symbol sequences, and the matrix of each symbol."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, uses: int = RULE_USES):
        self.matrices = [turn_matrix(k) for k in range(9)]
        self.known: dict[bytes, Row] = {}
        symbols, owner = symbols.astype(np.int64), np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(symbols)]))
        while len(symbols) > 1:
            size = len(self.matrices)
            pairs = np.where(owner[1:] == owner[:-1], symbols[:-1] * size + symbols[1:], size * size)
            counts = np.bincount(pairs, minlength=size * size + 1)[:-1]
            pair = int(counts.argmax())
            at = np.flatnonzero(pairs == pair)
            if pair // size == pair % size and len(at):
                # In a run of one symbol, every second place starts a pair.
                begins = np.r_[True, np.diff(at) > 1]
                at = at[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]
            if len(at) < uses:
                break
            left, right = self.matrices[pair // size], self.matrices[pair % size]
            self.matrices.append([times(row, right) for row in left])
            symbols[at] = size
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        self.symbols = symbols
        self.cuts = np.searchsorted(owner, np.arange(len(starts) + 1))

    def through(self, sequence: int, state: int) -> Row:
        """Cheapest edits of a whole sequence from one state to each other."""
        symbols = self.symbols[self.cuts[sequence] : self.cuts[sequence + 1]]
        key = symbols.tobytes() + bytes([state])
        if key not in self.known:
            row: Row = [(0, Rope()) if k == state else None for k in range(4)]
            for symbol in symbols.tolist():
                row = times(row, self.matrices[symbol])
            self.known[key] = row
        return self.known[key]


def finished(row: Row) -> tuple[int, str]:
    """Cost and edits of a whole conversation, which may end empty or after an assistant turn."""
    ends = times(row, INSERTIONS)
    cost, edits = min(ends[k] for k in (START, ASSISTANT) if ends[k])
    return cost, str(edits)


_COUNTS = ["blank", "duplicate", "truncated", "illegal", "turns"]
_PIECE = (
    "conv_id long, piece long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", least long, most long, first string, last string, "
    "cost long, audit string, costs array<long>, audits array<string>"
)
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= STRETCH:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a stretch of sorted turns; the first and last may go on elsewhere."""
    for number, table in enumerate(_stretches(batches)):
        column = {c: table[c].to_numpy() for c in ("kind", "copies", "first")}
        conv, turn, initial = (table[c].to_pylist() for c in ("conv_id", "turn", "initial"))
        n = len(conv)
        starts = np.array([k for k in range(n) if not k or conv[k] != conv[k - 1]])
        same = np.ones(n, bool)
        same[starts] = False
        copies, kind, new = column["copies"], column["kind"], column["first"].astype(bool)
        role = np.array(["sua".find(c) if c else -1 for c in initial])
        symbol = np.where((kind == 2) | ~new, 0, 1 + 2 * np.where(role < 0, 3, role) + (kind == 1))
        expanded = np.zeros(int(copies.sum()), np.int64)
        begins = np.cumsum(copies) - copies
        expanded[begins] = symbol
        rules = Rules(expanded, begins[starts])
        bad_pair = np.array([k > 0 and (initial[k - 1] + initial[k]) not in SOUND_PAIRS for k in range(n)]) & same
        new_turn = np.array([turn[k] is not None and (not same[k] or turn[k] != turn[k - 1]) for k in range(n)])
        counts = [
            np.where(kind == 2, copies, 0),
            np.where(kind == 2, 0, copies - new),
            (kind == 1) & new,
            copies - 1 + bad_pair,
            new_turn,
        ]
        sums = [np.add.reduceat(c.astype(np.int64), starts).tolist() for c in counts]
        piece = (TaskContext.get().partitionId() << 32) + number
        out = []
        for k, (a, b) in enumerate(zip(starts.tolist(), [*starts[1:].tolist(), n], strict=True)):
            turns = [turn[j] for j in range(a, b) if turn[j] is not None]
            row = [conv[a], piece, *(s[k] for s in sums), min(turns, default=None), max(turns, default=None), initial[a], initial[b - 1]]
            if 0 < k < len(starts) - 1:
                out.append([*row, *finished(rules.through(k, START)), None, None])
            else:
                cells = [cell for state in range(4) for cell in rules.through(k, state)]
                out.append([*row, None, None, [c and c[0] for c in cells], [c and str(c[1]) for c in cells]])
        names = [part.split()[0] for part in _PIECE.split(", ")]
        types = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
        kinds = [types[part.split()[1]] for part in _PIECE.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)


def _joined(pieces: pa.Table) -> pa.Table:
    """The report of one conversation from its pieces."""
    rows = sorted(pieces.to_pylist(), key=lambda r: r["piece"])
    total, ways = {c: sum(r[c] for r in rows) for c in _COUNTS}, [(0, Rope()), None, None, None]
    for k, row in enumerate(rows):
        cells = [None if c is None else (c, Rope(e)) for c, e in zip(row["costs"], row["audits"], strict=True)]
        ways = times(ways, [cells[4 * s : 4 * s + 4] for s in range(4)])
        if k:
            total["illegal"] += (rows[k - 1]["last"] + row["first"]) not in SOUND_PAIRS
            total["turns"] -= row["least"] is not None and rows[k - 1]["most"] == row["least"]
    turns = [r[c] for r in rows for c in ("least", "most") if r[c] is not None]
    gaps = max(turns) - min(turns) + 1 - total["turns"] if turns else 0
    cost, audit = finished(ways)
    del total["turns"]
    values = {"conv_id": rows[0]["conv_id"], "gaps": gaps, **total, "cost": cost, "audit": audit}
    return pa.table({name: pa.array([x], pa.string() if name == "audit" else pa.int64()) for name, x in values.items()})


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with nulls as one space, and a hash that orders those of one number and role."""
    clean = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    return clean.withColumn("digest", F.xxhash64("text"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are read by
    number, null ones first; those of one number by role and a hash of their text.
    A null role or text is one space, and turns with a null ``conv_id`` are one
    conversation. A turn's first fault counts: blank, duplicate (role and text seen
    earlier in the conversation) or truncated (not ending in ``.``, ``!`` or ``?``).
    Blank turns and duplicates must be deleted.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours with roles out of order), ``cost``, and
    ``audit``: the edits in order, by their initials.
    """
    ship_library(turns.sparkSession)
    solid = F.expr(f"trim(TRAILING '{_SPACE}' FROM text)")
    kind = F.when(solid == "", 2).when(F.right(solid, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    marked = _ordered_turns(turns).select("conv_id", "turn", "role", "digest", kind.alias("kind"))
    distinct = marked.groupBy("conv_id", "turn", "role", "digest").agg(F.min("kind").alias("kind"), F.count(F.lit(1)).alias("copies"))
    text = ["conv_id", "role", "digest"]
    earliest = marked.groupBy(text).agg(F.min("turn").alias("_turn"), F.bool_or(F.col("turn").isNull()).alias("_null"))
    earliest = earliest.select("_turn", "_null", *[F.col(c).alias(f"_{c}") for c in text])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in text]
    first = F.col("turn").isNull() | (~F.col("_null") & (F.col("turn") == F.col("_turn")))
    symbols = distinct.join(earliest, same).select(
        "conv_id", "turn", "role", "digest", F.left("role", F.lit(1)).alias("initial"), "kind", "copies", first.alias("first")
    )
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "digest")]
    pieces = write_version(symbols.orderBy(order).mapInArrow(_pieces, _PIECE), "conversation_pieces")
    gaps = F.coalesce(F.col("most") - F.col("least") + 1 - F.col("turns"), F.lit(0)).alias("gaps")
    whole = pieces.filter("costs IS NULL").select("conv_id", gaps, *_COUNTS[:4], "cost", "audit")
    return whole.unionByName(pieces.filter("costs IS NOT NULL").groupBy("conv_id").applyInArrow(_joined, _REPORT))


def _with_edits(turns: DataFrame, report: DataFrame) -> DataFrame:
    """Each conversation's edits, then its turns in order."""
    rows = _ordered_turns(turns).withColumn("edits", F.lit(None).cast("string"))
    blank = {c: F.lit(None) for c in ("turn", "role", "text", "digest")}
    edits = report.select("conv_id", F.col("audit").alias("edits")).withColumns(blank)
    order = [F.col("edits").isNull(), *[F.col(c).asc_nulls_first() for c in ("turn", "role", "digest")]]
    return rows.unionByName(edits).repartition("conv_id").sortWithinPartitions(F.col("conv_id").asc_nulls_first(), *order)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str | None, str]]:
    """Conversation, role and text of each repaired turn, after one row with null for a role for each conversation."""
    conv, edits, at, last, tail = None, "", 0, "", 0

    def inserted() -> Iterator[tuple[int | None, str, str]]:
        nonlocal at, last
        while at < len(edits) and edits[at] == "I":
            at, last = at + 1, "assistant" if last[:1] == "u" else "user"
            yield conv, last, ""

    for batch in batches:
        for found, role, text, new in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "edits")), strict=True):
            if new is not None:
                conv, edits, at, last, tail = found, new, 0, "", len(new.rstrip("I"))
                yield conv, None, ""
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit != "D":
                last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
                yield conv, last, text
            if at == tail:
                yield from inserted()


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0 without gaps), ``role`` and ``text``."""
    ship_library(turns.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        for conv, role, text in _repaired(batches):
            place = 0 if role is None else place + 1
            if role is not None:
                rows.append((conv, place - 1, role, text))
            if len(rows) == 1000:
                yield batch(rows)
                rows = []
        yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
        return pa.RecordBatch.from_pydict({name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate(types)})

    return _with_edits(turns, report).mapInArrow(write, "conv_id long, turn long, role string, text string")


def repaired_digests(turns: DataFrame, report: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines of ``role:text``, hashed turn by turn."""
    ship_library(turns.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convs, digests, open_hash, joint = [], [], None, b""
        for conv, role, text in _repaired(batches):
            if role is None:
                digests += [open_hash.hexdigest()] if open_hash else []
                convs.append(conv)
                open_hash, joint = hashlib.sha256(), b""
            else:
                open_hash.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
        digests += [open_hash.hexdigest()] if open_hash else []
        yield pa.RecordBatch.from_arrays([pa.array(convs, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])

    return _with_edits(turns, report).mapInArrow(write, "conv_id long, repaired_sha256 string")
