"""Repair of conversations: the cheapest edits that make their turns alternate."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Role initials that may follow: 0 nothing yet, 1 after the system, 2 after the user, 3 after the assistant.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ROLES = {"u": "user", "a": "assistant"}
ENDS = (0, 3)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
BASE, PRIME = 1_000_003, (1 << 61) - 1
RESULT = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edit:
    """The last edit of an audit; earlier ones are shared with other audits.

    ``up[k]`` is the audit without its last 2**k edits, ``mark`` a rolling hash of all edits.
    """

    __slots__ = ("initial", "line", "length", "mark", "up")

    def __init__(self, before: Edit | None, initial: str = "", line: str | None = None):
        self.initial, self.line = initial, line
        self.length = before.length + 1 if before else 0
        self.mark = (before.mark * BASE + ord(initial)) % PRIME if before else 0
        self.up = [before] if before else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def cut(self, length: int) -> Edit:
        """The audit's first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def path(self, start: Edit | None = None) -> list[Edit]:
        """The edits after ``start``, in order."""
        node, edits = self, []
        while node is not start and node.up:
            edits.append(node)
            node = node.up[0]
        return edits[::-1]


def fork(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The first edits in which two audits of equal length differ, or the audits themselves if they don't."""
    whole = a, b
    if a.mark == b.mark:
        if a is b or [e.initial for e in a.path()] == [e.initial for e in b.path()]:
            return a, b
    else:
        for k in range(len(a.up) - 1, -1, -1):
            if k < len(a.up) and a.up[k].mark != b.up[k].mark:
                a, b = a.up[k], b.up[k]
        if a.up[0] is b.up[0] or [e.initial for e in a.up[0].path()] == [e.initial for e in b.up[0].path()]:
            return a, b
    return next(pair for pair in zip(whole[0].path(), whole[1].path()) if pair[0].initial != pair[1].initial)  # equal hashes of unequal edits


def smaller(a: Edit, b: Edit) -> bool:
    """Whether audit ``a`` comes before ``b`` in the order of strings."""
    if a is b:
        return False
    length = min(a.length, b.length)
    x, y = fork(a.cut(length), b.cut(length))
    return (x.initial, a.length) < (y.initial, b.length)


class Repair:
    """The cheapest audit for the turns read so far, for each role that may come last."""

    def __init__(self, settle: int = 4096):
        self.best = {0: (0, Edit(None))}
        self.settle, self.read = settle, 0
        self.audit: list[str] = []
        self.text, self.lines = hashlib.sha256(), 0
        self.insert()

    def offer(self, best: dict, state: int, cost: int, before: Edit, initial: str, line: str | None) -> bool:
        held = best.get(state)
        if held and held[0] < cost:
            return False
        edit = Edit(before, initial, line)
        if held and held[0] == cost and not smaller(edit, held[1]):
            return False
        best[state] = cost, edit
        return True

    def insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, edit) in list(self.best.items()):
                for initial, role in ROLES.items():
                    if initial in NEXT[state]:
                        changed |= self.offer(self.best, NEXT[state][initial], cost + INSERT, edit, "I", role + ":")

    def turn(self, role: str, text: str, faulty: bool, truncated: bool) -> None:
        best: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED if truncated else 0
        for state, (cost, edit) in self.best.items():
            self.offer(best, state, cost + DELETE, edit, "D", None)
            if faulty:
                continue
            if role[:1] in NEXT[state]:
                self.offer(best, NEXT[state][role[:1]], cost + extra, edit, "K", f"{role}:{text}")
            for initial, other in ROLES.items():
                if initial in NEXT[state]:
                    self.offer(best, NEXT[state][initial], cost + extra + REROLE, edit, "R", f"{other}:{text}")
        self.best = best
        self.insert()
        hopeless = self.best[3][0] + INSERT  # any later turns cost at most one added turn more after the assistant than elsewhere
        self.best = {state: held for state, held in self.best.items() if held[0] <= hopeless}
        self.read += 1
        if self.read % self.settle == 0:
            self.release()

    def write(self, edits: list[Edit]) -> None:
        for edit in edits:
            self.audit.append(edit.initial)
            if edit.line is not None:
                self.text.update((("\n" if self.lines else "") + edit.line).encode("utf-8", "replace"))
                self.lines += 1

    def release(self) -> None:
        """Write down the edits that all audits share and forget them, so long conversations need little memory."""
        audits = [edit for _, edit in self.best.values()]
        shared = audits[0]
        for other in audits[1:]:
            length = min(shared.length, other.length)
            shared, other = shared.cut(length), other.cut(length)
            while shared is not other:
                step = next((k for k in range(len(shared.up) - 1, -1, -1) if shared.up[k] is not other.up[k]), 0)
                shared, other = shared.up[step], other.up[step]
        self.write(shared.path())
        copies = {id(shared): Edit(None)}
        for _, edit in self.best.values():
            for e in edit.path(shared):
                copies.setdefault(id(e), Edit(copies[id(e.up[0])], e.initial, e.line))
        self.best = {state: (cost, copies[id(edit)]) for state, (cost, edit) in self.best.items()}

    def result(self) -> tuple[int, str, str]:
        cost, edit = None, None
        for end in ENDS:
            if end in self.best and (cost is None or self.best[end][0] < cost or self.best[end][0] == cost and smaller(self.best[end][1], edit)):
                cost, edit = self.best[end]
        self.write(edit.path())
        return cost, "".join(self.audit), self.text.hexdigest()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation in ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    Turns are read in order, null numbers first, rows of one number by role and text. A null role
    or text counts as one space. A turn is blank, or repeats an earlier role and text, or is cut
    off before a full stop, exclamation or question mark. Blank and repeated turns must go (D);
    others may stay (K), change their role (R) or go, and empty turns may be added (I), so that
    user and assistant alternate, after a system turn if there is one. ``audit`` lists the edits;
    of equally cheap ones the first in string order counts.

    Repeats are found by a grouping, so a conversation of any length streams through its task:
    edits that no later turn can change are written down at once. Null conv_ids are one
    conversation; an empty table gives an empty result; other columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType
    spoken = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("said", F.sha2(F.concat_ws("\n", "role", "text"), 256))
    place = F.struct(F.coalesce("turn", F.lit(-(1 << 63))).alias("turn"), F.col("turn").isNotNull().alias("known"))
    repeated = spoken.groupBy("conv_id", "said").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    marked = spoken.alias("s").join(repeated.alias("r"), F.expr("s.conv_id <=> r.conv_id and s.said = r.said"), "left").select(
        "s.*", F.col("r.n").isNotNull().alias("repeated"), (place > F.col("r.first")).alias("later")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RESULT.split(", ")]
        conv, repair = None, None

        def done() -> dict:
            cost, audit, text = repair.result()
            gaps = last - lowest + 1 - distinct if distinct else 0
            return dict(zip(names, (conv, gaps, *faults, illegal, cost, audit, text)))

        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "said", "repeated", "later"))):
                key, turn, role, text, said, twin, later = row
                if repair is None or key != conv:
                    if repair:
                        out.append(done())
                    conv, repair, faults, illegal = key, Repair(), [0, 0, 0], 0
                    before, above, lowest, last, distinct = None, None, turn, None, 0
                if turn is not None and turn != last:
                    lowest = turn if last is None else lowest
                    last, distinct = turn, distinct + 1
                end = text.rstrip(BLANK)[-1:]
                fault = 0 if not end else 1 if twin and (later or above == (turn, said)) else 2 if end not in ".!?" else None
                if fault is not None:
                    faults[fault] += 1
                if before is not None:
                    illegal += before + role[:1] not in ("su", "ua", "au")
                before, above = role[:1], (turn, said)
                repair.turn(role, text, fault in (0, 1), fault == 2)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
        if repair:
            yield pa.RecordBatch.from_pylist([done()], schema=schema)

    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[t]) for name, t in (field.split() for field in RESULT.split(", "))])
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, RESULT).withColumn("conv_id", F.col("conv_id").cast(kind))
