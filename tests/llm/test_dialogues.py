"""Conversation repair against a plain search over all edits. All turns here are made up for the test."""

import hashlib
import random
import re
from functools import cache

from pulsekit.llm.dialogues import Edit, Repair, fork, repair_conversations, smaller

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows):
    """The cheapest edits by trying all of them, and the text that they leave."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserts):
        options = []
        if i == len(rows) and last in ("", "a"):
            options.append((0, "", ()))
        if inserts < 4:
            options += [(5 + c, "I" + a, (("user:" if r == "u" else "assistant:"), *t)) for r in "ua" if r in NEXT[last] for c, a, t in [best(i, r, inserts + 1)]]
        if i < len(rows):
            role, text = rows[i]
            more = 5 if faults[i] == "truncated" else 0
            cost, audit, lines = best(i + 1, last, 0)
            options.append((2 + cost, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                for edit, price, name in [("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")]:
                    if name[:1] and name[0] in NEXT[last]:
                        cost, audit, lines = best(i + 1, name[0], 0)
                        options.append((price + more + cost, edit + audit, (f"{name}:{text}", *lines)))
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversation(draw, length):
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "Well. \n", "One more.", "Two more.", "Three."]
    return [(draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), draw.choice(texts) if draw.random() < 0.5 else f"Made-up {draw.random()}.") for _ in range(length)]


def test_repairs_match_a_plain_search(spark):
    draw = random.Random(3)
    talks = {i: conversation(draw, draw.randint(1, 12)) for i in range(300)}
    rows = [(i, 3 * t, role, text, "x") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, talk in talks.items():
        r = got[i]
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) == plain_repair(talk), talk
        assert r.gaps == 2 * (len(talk) - 1)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "Hi.", ""), (1, 5, None, None, ""), (1, 5, "assistant", "Yes.", ""), (1, 5, "assistant", "Yes.", ""),
        (None, None, "user", "Only this.", ""), (2**60 + 1, 2**60 + 1, "user", "Ok.", ""), (2**60 + 1, 2**60 + 3, "assistant", "Ok.", ""),
    ]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].audit, got[1].gaps, got[1].blank, got[1].duplicate, got[1].illegal) == ("KDKD", 0, 1, 1, 3)
    assert (got[None].audit, got[None].gaps) == ("D", 0)
    assert (got[2**60 + 1].audit, got[2**60 + 1].gaps) == ("KK", 1)
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_forget_settled_edits():
    draw = random.Random(4)
    short, whole = Repair(settle=7), Repair(settle=10**9)
    for role, text in conversation(draw, 3000):
        state = not text.strip(), bool(re.search(r"[^.!?\s]\s*$", text))
        short.turn(role, text, *state)
        whole.turn(role, text, *state)
        assert max(edit.length for _, edit in short.best.values()) < 200
    assert short.result() == whole.result()


def test_equal_hashes_of_unequal_edits():
    a = b = Edit(None)
    for x, y in zip("KKDK", "KKRK"):
        a, b = Edit(a, x), Edit(b, y)
    a.mark = b.mark  # a made-up collision
    assert [e.initial for e in fork(a, b)] == ["D", "R"] and smaller(a, b) and not smaller(b, a)
