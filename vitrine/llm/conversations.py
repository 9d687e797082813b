"""Repair of the turn structure of conversations at the least cost.

A well-formed conversation has an optional system message, then pairs of a user and an
assistant message. Each row is kept, given another role or deleted, and empty messages
can be inserted. What a row allows depends only on its symbol: its role and its fault.
A symbol is a min-plus matrix over four states (nothing yet, after system, after user,
after assistant); a run of equal symbols is a power of that matrix, built from cached
binary powers. Costs are carried from the end to the start run by run, then the edits
are unrolled from the start on.

Matrices also sum up parts of a conversation, so one of any length is cut into parts
that several tasks handle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

_BLANKS = " \t\n\v\f\r"
_NEVER = 1 << 60
#: The state that an inserted or renamed message leads to, and its role.
_NEXT, _ROLE = (2, 2, 3, 2), ("user", "user", "assistant", "user")
_KEEP = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: Cost from each state to a well-formed end.
_END = (0, 4, 2, 0)
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _moves(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of each edit that uses up a row, in order of the letters."""
    role, fault = symbol
    found = [("D", DELETE, state)]
    if fault in "-t":
        extra = TRUNCATED * (fault == "t")
        kept = _KEEP.get(role, (None,) * 4)[state]
        found += [("K", extra, kept)] * (kept is not None) + [("R", RENAME + extra, _NEXT[state])]
    return found


def _times(a: tuple, b: tuple) -> tuple:
    """Min-plus product of two matrices given as rows."""
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


@lru_cache(maxsize=4096)
def _power(symbol: str, k: int) -> tuple:
    """The matrix of ``2 ** k`` rows of one symbol; messages can be inserted before each."""
    if k:
        return _times(_power(symbol, k - 1), _power(symbol, k - 1))
    insert = [[0 if i == j else _NEVER for j in range(4)] for i in range(4)]
    for i in range(4):
        for steps, j in ((1, _NEXT[i]), (2, _NEXT[_NEXT[i]])):
            insert[i][j] = min(insert[i][j], steps * INSERT)
    row = [[min([c for _, c, to in _moves(symbol, i) if to == j], default=_NEVER) for j in range(4)] for i in range(4)]
    return _times(insert, row)


def run_matrix(symbol: str, n: int) -> tuple:
    """The matrix of ``n`` rows of one symbol."""
    parts = [_power(symbol, k) for k in range(n.bit_length()) if n >> k & 1]
    whole = parts[0]
    for part in parts[1:]:
        whole = _times(whole, part)
    return whole


def _before(matrix: tuple, ahead: tuple) -> tuple:
    """Costs from each state before the rows of ``matrix``, given those after them."""
    return tuple(min(x + y for x, y in zip(row, ahead)) for row in matrix)


@lru_cache(maxsize=1 << 16)
def _choice(symbol: str, state: int, ahead: tuple) -> tuple[str, int]:
    """The least letters, in ASCII order, of the cheapest edits up to a row, and the state after it."""
    here = _before(_power(symbol, 0), ahead)
    inserted = ""
    while True:
        letters = {letter: to for letter, cost, to in _moves(symbol, state) if cost + ahead[to] == here[state]}
        if "D" not in letters and INSERT + here[_NEXT[state]] == here[state]:
            inserted, state = inserted + "I", _NEXT[state]
            continue
        letter = min(letters)
        return inserted + letter, letters[letter]


def edits(symbols: list[str], state: int = 0, ahead: tuple = _END) -> tuple[list[str], int]:
    """Letters of the cheapest edits for each row, from ``state`` on, and the state after them.

    ``ahead`` has the costs from each state after these rows. Of equally cheap edits,
    the ASCII-least letters win.
    """
    runs = [(symbol, len(list(rows))) for symbol, rows in groupby(symbols)]
    after = [tuple(ahead)]
    for symbol, n in reversed(runs[1:]):
        after.append(_before(run_matrix(symbol, n), after[-1]))
    letters = []
    for symbol, n in runs:
        costs = [after.pop()]
        for _ in range(n - 1):
            costs.append(_before(_power(symbol, 0), costs[-1]))
        while costs:
            least = min(costs[-1])
            done, state = _choice(symbol, state, tuple(c - least for c in costs.pop()))
            letters.append(done)
    return letters, state


def repaired(letters: list[str], rows: list[tuple[str, str]], state: int = 0) -> Iterator[str]:
    """``role:text`` of each message that the edits leave, from ``state`` on."""
    for done, (role, text) in zip(letters, rows):
        for letter in done:
            if letter in "IR":
                yield f"{_ROLE[state]}:{text if letter == 'R' else ''}"
                state = _NEXT[state]
            elif letter == "K":
                yield f"{role}:{text}"
                state = _KEEP[role[0]][state]


def symbol_of(role: str, text: str, again: bool) -> str:
    """The role's initial (``x``: none that fits) and ``b``lank, ``d``uplicate, ``t``runcated or ``-``."""
    said = text.rstrip(_BLANKS)
    fault = "b" if not said else "d" if again else "-" if said[-1] in ".!?" else "t"
    return (role[0] if role and role[0] in _KEEP else "x") + fault


_COLUMNS = ["conv_id", "part", "turn", "role", "text", "again", "ahead"]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per conversation, from rows sorted by conversation, part and place. One part is held at a time."""
    one = next(batches, None)
    if one is None:
        return
    schema = pa.schema([one.schema.field("conv_id"), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])
    rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in _COLUMNS)) for b in chain([one], batches))
    done, held = [], 0
    for conv_id, own in groupby(rows, lambda r: r[0]):
        out = dict.fromkeys(_COUNTS, 0) | {"conv_id": conv_id}
        digest, gap, audit, state, seen = hashlib.sha256(), "", [], 0, set()
        first = turn = before = None
        for _, part in groupby(own, lambda r: r[1]):
            part = list(part)
            symbols = []
            for _, _, at, role, text, again, _ in part:
                if again is None:
                    again = (role, text) in seen
                    seen.add((role, text))
                symbols.append(symbol_of(role, text, again))
                if at is not None:
                    first = at if first is None else first
                    out["gaps"] -= at != turn
                    turn = at
                initial = role[:1]
                out["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
            letters, after = edits(symbols, state, part[0][6] or _END)
            for message in repaired(letters, [r[3:5] for r in part], state):
                digest.update((gap + message).encode())
                gap = "\n"
            state = after
            audit.append("".join(letters))
            for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t")):
                out[name] += sum(s[1] == letter for s in symbols)
            out["cost"] += TRUNCATED * sum(s[1] == "t" and x[-1] != "D" for s, x in zip(symbols, letters))
        closing = ["I"] * (_END[state] // INSERT)
        for message in repaired(closing, [("", "")] * len(closing), state):
            digest.update((gap + message).encode())
        audit = "".join([*audit, *closing])
        out["gaps"] += 0 if first is None else turn - first + 1
        out["cost"] += DELETE * audit.count("D") + INSERT * audit.count("I") + RENAME * audit.count("R")
        done.append(out | {"audit": audit, "repaired_sha256": digest.hexdigest()})
        held += len(audit)
        if len(done) == 5000 or held > 1 << 22:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done, held = [], 0
    yield pa.RecordBatch.from_pylist(done, schema=schema)


def _parts(rows: DataFrame) -> DataFrame:
    """Long conversations cut into parts, each with the costs ``ahead`` of its last row."""
    order = ["conv_id", "turn", "role", "text"]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select(*order, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
                    .withColumn("said", F.sha2(F.to_json(F.struct("role", "text")), 256)))
    repeated = (placed.groupBy("conv_id", "said").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
                .select(F.col("conv_id").alias("c"), F.col("said").alias("s"), "first"))
    marked = stored(placed.join(repeated, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("said") == F.col("s")), "left")
                    .select(*order, "part", "at", F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("again")))

    def sum_up(part: pa.Table) -> pa.Table:
        part = part.sort_by("at")
        whole = None
        for symbol, run in groupby(map(symbol_of, *(part[c].to_pylist() for c in ("role", "text", "again")))):
            matrix = run_matrix(symbol, len(list(run)))
            whole = matrix if whole is None else _times(whole, matrix)
        return pa.table({"conv_id": part["conv_id"][:1], "part": part["part"][:1], "matrix": [list(chain(*whole))]})

    def look_ahead(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        after = [_END]
        for matrix in parts["matrix"].to_pylist()[:0:-1]:
            after.append(_before(tuple(zip(*[iter(matrix)] * 4)), after[-1]))
        return pa.table({"c": parts["conv_id"], "p": parts["part"], "ahead": pa.array(after[::-1], pa.list_(pa.int64()))})

    kind = rows.schema["conv_id"].dataType.simpleString()
    sums = marked.groupBy("conv_id", "part").applyInArrow(sum_up, f"conv_id {kind}, part int, matrix array<long>")
    ahead = sums.groupBy("conv_id").applyInArrow(look_ahead, f"c {kind}, p int, ahead array<long>")
    return (marked.join(stored(ahead), F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
            .select(*_COLUMNS, "at"))


def repair_conversations(rows: DataFrame, max_rows: int = 100_000, max_bytes: int = 64 << 20) -> DataFrame:
    """A row per conversation: its faults, the cheapest repair and a digest of the repaired text.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows
    are taken by turn, nulls first, and rows of one turn by role and text. A null role or text is
    one space. Each row counts for its first fault: ``blank``, ``duplicate`` (role and text came
    before) or ``truncated`` (no end mark). ``illegal`` counts neighbours out of order, ``gaps``
    missing turns. ``audit`` has a letter for each edit: K(eep), R(ename), D(elete), I(nsert).
    A null ``conv_id`` is a conversation too. No rows give no conversations.

    Conversations above either limit are cut into parts for several tasks; the result is
    the same. Their text is then hashed part by part.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    long = stored(rows.groupBy("conv_id").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
                  .where((F.col("n") > max_rows) | (F.col("bytes") > max_bytes)).select(F.col("conv_id").alias("c")))
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    short = rows.join(long, same, "left_anti").select(
        "conv_id", F.lit(0).alias("part"), "turn", "role", "text", F.lit(None).cast("boolean").alias("again"),
        F.lit(None).cast("array<long>").alias("ahead"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    out = f"conv_id {kind}, " + ", ".join([*(f"{c} long" for c in _COUNTS), "audit string, repaired_sha256 string"])
    found = short.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, out)
    if long.isEmpty():
        return found
    parts = _parts(rows.join(long, same, "left_semi"))
    return found.union(parts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "at").mapInArrow(_repair, out))
