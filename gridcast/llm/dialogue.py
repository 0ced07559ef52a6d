"""Repair of conversations whose turns are missing, repeated, cut off or of the wrong role.

A repaired conversation is empty, or a system message if any and then user and assistant in
turn. Each row can be kept, given another role or deleted, and rows without text can be put in.
The cheapest such edits are found by dynamic programming over the rows and what the last
repaired row was. Of equally cheap ones the audit, a letter for each edit, decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cost of each edit; a row that is kept or given a role though its text is cut off costs ``CUT_OFF`` more.
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 3, 2, 0, 2, 1
#: Rows whose edits are ranked at once; longer conversations go from one such part to the next.
PART_ROWS = 1 << 14
#: Conversations up to this length are often alike to the repair, and their edits are remembered.
SHORT_ROWS = 64

# What the last repaired row was: none, system, user or assistant. A conversation can end after the first and the last.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (0, 1 << 40, 1 << 40, 0)
#: After each of them, the role that a row without one takes, and what keeping a row of each role leads to (-1: not allowed).
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])
KEPT = {b"s": (SYSTEM, -1, -1, -1), b"u": (USER, USER, -1, USER), b"a": (-1, -1, ASSISTANT, -1), b"-": (-1, -1, -1, -1)}
ROLES = ("", "system", "user", "assistant")
WHITE = " \t\n\x0b\x0c\r"

# A row to the repair is one byte: the initial of its role and what is wrong with it.
INITIALS, FAULTS = b"sua-", ("none", "truncated", "duplicate", "blank")
_KEPT = np.array([KEPT[bytes([c])] for c in INITIALS])


def _inserted(a: int, b: int, c: int, d: int) -> tuple[int, int, int, int]:
    """Costs up to the end once rows may be put in."""
    c, d = min(c, INSERT + d), min(d, INSERT + c)
    return min(a, INSERT + c), min(b, INSERT + c), c, d


def _before(code: int, after: tuple[int, int, int, int]) -> tuple[int, int, int, int]:
    """Least cost from before a row to the end, for each last repaired row."""
    a, b, c, d = after
    deleted = (a + DELETE, b + DELETE, c + DELETE, d + DELETE)
    initial, fault = divmod(code, 4)
    if fault >= 2:
        return _inserted(*deleted)
    more = CUT_OFF * fault
    user, assistant = REROLE + more + c, REROLE + more + d
    costs = [min(deleted[0], user), min(deleted[1], user), min(deleted[2], assistant), min(deleted[3], user)]
    for last, now in enumerate(_KEPT[initial].tolist()):
        if now >= 0:
            costs[last] = min(costs[last], KEEP + more + after[now])
    return _inserted(*costs)


def _least_part(codes: np.ndarray, costs: np.ndarray, last: int) -> tuple[bytes, int]:
    """The least audit of the cheapest edits of some rows, from ``last`` on, and what it ends with.

    ``costs`` has a row for each place between the rows. A node is such a place and a last
    repaired row. A letter leads from it to one other node, so its least audit of each length
    ends at one node. Doubling these pointers doubles the length by which nodes are ranked; the
    ranks pick each node's arc, and the pointers then list the path's nodes, all in step.
    """
    n = len(codes)
    place, state = np.divmod(np.arange(4 * n), 4)
    initial, fault = np.divmod(codes[place].astype(int), 4)
    now, more = costs[place, state], CUT_OFF * (fault == 1)
    kept, role = _KEPT[initial, state], FOLLOWING[state]
    arcs = []
    for letter, to, cost, allowed in (
        (b"D", 4 * (place + 1) + state, DELETE, True), (b"I", 4 * place + role, INSERT, True),
        (b"K", 4 * (place + 1) + kept, KEEP + more, (kept >= 0) & (fault < 2)), (b"R", 4 * (place + 1) + role, REROLE + more, fault < 2),
    ):
        at = np.flatnonzero(allowed & (now == cost + costs.ravel()[np.minimum(to, costs.size - 1)]))
        arcs.append(np.stack([at, np.full(len(at), letter[0]), to[at]]))
    source, letter, target = np.concatenate(arcs, axis=1)

    nodes = 4 * (n + 1)
    rank = np.zeros(nodes, np.int64)

    def pick() -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((rank[target], letter, source))
        first = order[np.unique(source[order], return_index=True)[1]]
        to, by = np.arange(nodes), np.zeros(nodes, np.uint8)
        to[source[first]], by[source[first]] = target[first], letter[first]
        return to, by

    pointer, by = pick()
    rank = by.astype(np.int64)
    while by[pointer[last]]:
        rank = np.unique(rank * nodes * 256 + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    pointer, by = pick()
    pointers = [pointer]
    while by[pointers[-1][last]]:
        pointers.append(pointers[-1][pointers[-1]])
    path = np.array([last])
    for p in reversed(pointers):
        path = np.stack([path, p[path]], axis=1).ravel()
    letters = by[path]
    return letters[letters > 0].tobytes(), int(pointers[-1][last]) % 4


def cheapest_edits(codes: bytes, part_rows: int = PART_ROWS) -> tuple[int, str]:
    """The cost and the least audit of the cheapest edits of a conversation, a byte for each row."""
    after, ends = _inserted(*ENDS), []
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % part_rows == 0 or i + 1 == len(codes):
            ends.append(after)
        after = _before(codes[i], after)
    cost, last, audit = after[NONE], NONE, []
    for at in range(0, len(codes), part_rows):
        part = codes[at : at + part_rows]
        costs = [ends.pop()]
        for code in reversed(part):
            costs.append(_before(code, costs[-1]))
        letters, last = _least_part(np.frombuffer(part, np.uint8), np.array(costs[::-1]), last)
        audit.append(letters)
    audit.append(b"I" * {NONE: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[last])
    return cost, b"".join(audit).decode()


_remembered = lru_cache(1 << 16)(cheapest_edits)


def _rows(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """The rows with missing roles and texts empty, and what they are sorted by besides their turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    return turns.select(
        F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.left(text, F.lit(32)).alias("head"), F.xxhash64(text).alias("digest"),
    )


def _in_order(rows: DataFrame, *, first: tuple[str, ...] = (), last: tuple[str, ...] = ()) -> DataFrame:
    """Each conversation's rows together, by turn (missing first), role and text."""
    return rows.repartition("id").sortWithinPartitions("id", *first, F.asc_nulls_first("turn"), "role", "head", "digest", *last)


def _code(ending: Column, seen: Column) -> Column:
    """A row's byte: four times the place of its role's initial, plus the first fault that it has."""
    fault = F.when(ending == "", 3).when(seen > 1, 2).when(~ending.isin(".", "!", "?"), 1).otherwise(0)
    initial = F.left("role", F.lit(1))
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (4 * place + fault).cast("byte")


def _coded(rows: DataFrame) -> DataFrame:
    """The rows without their texts, each with its byte; equal rows are numbered to find the first."""
    compact = rows.select(
        "id", "turn", "role", "head", "digest", F.xxhash64(F.lit(1), "text").alias("second_digest"),
        F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).alias("ending"),
    )
    equal = Window.partitionBy("id", "role", "digest", "second_digest").orderBy(F.asc_nulls_first("turn"))
    numbered = compact.withColumn("seen", F.row_number().over(equal))
    return numbered.select("id", "turn", "role", "head", "digest", "seen", _code(F.col("ending"), F.col("seen")).alias("code"))


def _runs(b: pa.RecordBatch) -> Iterator[tuple[object, int, int]]:
    """Each conversation in a batch, and its first row and the one after its last."""
    ids = b.column("id").dictionary_encode(null_encoding="encode").indices.to_numpy()
    cuts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, int)
    yield from zip(b.column("id").take(pa.array(cuts)).to_pylist(), cuts.tolist(), [*cuts[1:].tolist(), len(ids)])


def _summary(codes: bytes, turns: tuple) -> tuple:
    fault, initial = np.bincount(np.frombuffer(codes, np.uint8) % 4, minlength=4), np.frombuffer(codes, np.uint8) // 4
    pair = initial[:-1] * 4 + initial[1:]
    illegal = len(pair) - np.isin(pair, [1, 6, 9]).sum()  # system and user, user and assistant, assistant and user
    low, high, distinct = turns
    cost, audit = (_remembered if len(codes) <= SHORT_ROWS else cheapest_edits)(codes)
    return (high - low + 1 - distinct if distinct else 0, int(fault[3]), int(fault[2]), int(fault[1]), int(illegal), cost, audit)


def repairs(
    turns: DataFrame, *, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """Per conversation its faults and the cheapest edits that repair it.

    Columns: the id, ``gaps`` (turn numbers left out between the first and the last), the rows
    that are ``blank``, a ``duplicate`` of an earlier one in role and text, or ``truncated`` (not
    ending in a full stop, question or exclamation mark), of which the first counts, ``illegal``
    pairs of neighbouring roles, the edits' ``cost`` and their ``audit``: K (keep), R (new
    role), D (delete, required for blank rows and duplicates) or I (insert), in order.

    Missing roles and texts are empty. Rows of one turn are taken by role and text, those
    without a turn come first. A null id is a conversation of its own. A conversation takes one
    task a byte for each row, as much as its audit.
    """
    rows = _rows(turns, id_column, turn_column, role_column, text_column)

    def solve(batches):
        now, codes, low, high, distinct = None, [], None, None, 0
        out: list = []

        def done():
            if codes:
                out.append((now, *_summary(b"".join(codes), (low, high, distinct))))

        for b in batches:
            code = b.column("code").to_numpy().astype(np.uint8)
            for name, a, z in _runs(b):
                if not codes or name != now:
                    done()
                    now, codes, low, high, distinct = name, [], None, None, 0
                codes.append(code[a:z].tobytes())
                turn = b.column("turn").slice(a, z - a).drop_null().to_numpy()
                if len(turn):
                    distinct += int(np.count_nonzero(np.diff(turn))) + (high is None or high != turn[0])
                    low, high = int(turn[0]) if low is None else low, int(turn[-1])
            if len(out) > 10_000:
                yield _batch(out, b.schema.field("id").type)
                out = []
        done()
        if out:
            yield _batch(out, b.schema.field("id").type)

    kind = rows.schema["id"].dataType.simpleString()
    found = _in_order(_coded(rows), last=("seen",)).select("id", "turn", "code").mapInArrow(
        solve, f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return found.withColumnRenamed("id", id_column)


def _batch(rows: list, kind: pa.DataType) -> pa.RecordBatch:
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kinds = [kind, *[pa.int64()] * 6, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def repaired(
    turns: DataFrame, repairs: DataFrame, *, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """The repaired conversations' rows: id, ``turn`` (null if put in), ``role``, ``text`` and ``edit``.

    ``repairs`` are those of the same rows. A conversation's rows stand together in one
    partition, in order. They stream through, however many they are.
    """
    rows = _rows(turns, id_column, turn_column, role_column, text_column).withColumn("kind", F.lit(1))
    first = repairs.select(
        F.col(id_column).alias("id"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
        F.lit("").alias("head"), F.lit(0).cast("long").alias("digest"), F.lit(0).alias("kind"),
    )

    def edit(batches):
        audit, at, last = "", 0, NONE
        for b in batches:
            ids, from_row, roles, edits, texts, old = [], [], [], [], b.column("text"), b.column("role").to_pylist()

            def put(i: int, row: int | None, role: str, letter: str) -> None:
                ids.append(i), from_row.append(row), roles.append(role), edits.append(letter)

            def insertions(i: int, last: int, at: int) -> tuple[int, int]:
                while audit[at : at + 1] == "I":
                    last, at = int(FOLLOWING[last]), at + 1
                    put(i, None, ROLES[last], "I")
                return last, at

            for i, kind in enumerate(b.column("kind").to_pylist()):
                if kind == 0:
                    audit, at, last = texts[i].as_py(), 0, NONE
                else:
                    letter, at = audit[at], at + 1
                    if letter == "R":
                        last = int(FOLLOWING[last])
                        put(i, i, ROLES[last], letter)
                    elif letter == "K":
                        last = int(_KEPT[INITIALS.index(old[i][:1].encode()), last])
                        put(i, i, old[i], letter)
                last, at = insertions(i, last, at)
            rows = pa.array(from_row, pa.int64())
            yield pa.RecordBatch.from_arrays([
                b.column("id").take(pa.array(ids, pa.int64())), b.column("turn").take(rows), pa.array(roles, pa.string()),
                texts.take(rows).fill_null(""), pa.array(edits, pa.string()),
            ], ["id", "turn", "role", "text", "edit"])

    ordered = _in_order(first.unionByName(rows), first=("kind",)).select("id", "kind", "turn", "role", "text")
    return ordered.mapInArrow(edit, f"id {rows.schema['id'].dataType.simpleString()}, turn long, role string, text string, edit string").withColumnRenamed("id", id_column)


def transcript_digests(rows: DataFrame, *, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation of ``repaired``, as lines of ``role:text``: the id and ``sha256``."""
    def digest(batches):
        now, sha, out = None, None, []
        for b in batches:
            lines = [f"{r}:{t}" for r, t in zip(b.column("role").to_pylist(), b.column("text").to_pylist())]
            for name, a, z in _runs(b):
                if sha is not None and name == now:
                    sha.update(b"\n")
                else:
                    if sha is not None:
                        out.append((now, sha.hexdigest()))
                    now, sha = name, hashlib.sha256()
                sha.update("\n".join(lines[a:z]).encode())
            kind = b.schema.field("id").type
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], kind), pa.array([r[1] for r in out], pa.string())], ["id", "sha256"])
            out = []
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([sha.hexdigest()])], ["id", "sha256"])

    named = rows.withColumnRenamed(id_column, "id").select("id", "role", "text")
    return named.mapInArrow(digest, f"id {named.schema['id'].dataType.simpleString()}, sha256 string").withColumnRenamed("id", id_column)
