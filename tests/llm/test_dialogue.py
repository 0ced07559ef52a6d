"""Conversation repair against a search of all edits, on made-up turns."""

import hashlib
import itertools
import random
import re

from gridcast.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, id string, kind int"


def every_edit(rows, limit):
    """All audits up to a cost with their results; ``rows`` are role, text and fault."""
    out = []

    def go(i, cost, audit, result):
        if cost > limit:
            return
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in result)):
                out.append((cost, audit, result))
        else:
            role, text, fault = rows[i]
            go(i + 1, cost + 3, audit + "D", result)
            if fault in (None, "truncated"):
                more = cost + (fault is not None)
                go(i + 1, more, audit + "K", [*result, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, more + 2, audit + "R", [*result, (new, text)])
        for new in ("user", "assistant"):
            go(i, cost + 2, audit + "I", [*result, (new, "")])

    go(0, 0, "", [])
    return out


def expected(rows):
    """Faults and repair of a conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    edits = next(found for limit in range(0, 40, 3) if (found := every_edit([(r, x, f) for (_, r, x), f in zip(rows, faults)], limit)))
    cost, audit, result = min(edits, key=lambda e: e[:2])
    text = "\n".join(f"{r}:{x}" for r, x in result)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_match_a_search_of_all_edits(spark):
    rng = random.Random(14)
    conversations = {}
    for i in range(150):
        texts = ["Yes.", "No!", "Cut off", "Why?\n", " \t", "", None, "a", "b."]
        roles = ["user", "assistant", "system", None, "tool"]
        weights = [6, 6, 2, 1, 1]
        conversations[i] = [(rng.choice([None, *range(8)]), rng.choices(roles, weights)[0], rng.choice(texts)) for _ in range(rng.randint(1, 5))]
    rows = [(i, *row, "clash", 1) for i, turns in conversations.items() for row in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = dialogue.repairs(turns)
    digests = {r.conv_id: r.sha256 for r in dialogue.transcript_digests(dialogue.repaired(turns, repairs)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    found = {r.conv_id: (*r[1:], digests.get(r.conv_id, nothing)) for r in repairs.collect()}
    for i, turns in conversations.items():
        assert found[i] == expected(turns), turns


def test_long_conversations_are_repaired_in_parts():
    rng = random.Random(4)
    for n in [*range(30), 3000]:
        codes = bytes(rng.choices([0, 4, 8, 5, 9, 6, 12], [1, 20, 20, 2, 2, 2, 1], k=n))
        cost, audit = dialogue.cheapest_edits(codes)
        assert len(audit) - audit.count("I") == n
        assert all(dialogue.cheapest_edits(codes, part) == (cost, audit) for part in (1, 2, 7, 100))


def test_conversations_without_rows_have_no_repairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert dialogue.repairs(empty).count() == 0
    assert dialogue.repaired(empty, dialogue.repairs(empty)).count() == 0
    unnamed = spark.createDataFrame([(None, 0, "user", "Hi.", None, None), (None, 1, "assistant", "Hello.", None, None)], SCHEMA)
    assert [(r.conv_id, r.cost, r.audit) for r in dialogue.repairs(unnamed).collect()] == [(None, 0, "KK")]
