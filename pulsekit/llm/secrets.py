"""Secrets in texts: fixed patterns, and formats learned from what they find."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.tables import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 6
#: A full stop at the end belongs to the sentence.
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{SHORTEST - 1},}}[A-Za-z0-9+/_=-]")
#: How much less likely a character of a secret may be than in labelled ones; rejects numbers with dots and dashes, whose digits are rare in prose.
SLACK = 0.5
KINDS = ("assign", "access", "hex", "format")


class Automaton:
    """A probabilistic automaton inferred from example strings.

    The examples form a prefix tree. From the root on, each state merges into the first
    kept state whose ending and next characters are statistically compatible, else it is kept.
    A merge can give kept states new children, so this goes on until each child is a kept state.
    """

    def __init__(self, examples: list[str], doubt: float = 0.05):
        self.arcs: list[dict[str, list[int]]] = [{}]  # by character: visits, next state
        self.ends, self.visits = [0], [0]
        self.margin = math.sqrt(0.5 * math.log(2 / doubt))
        for text in examples:
            state = 0
            for char in text:
                self.visits[state] += 1
                arc = self.arcs[state].setdefault(char, [0, len(self.arcs)])
                if arc[1] == len(self.arcs):
                    self.arcs.append({})
                    self.ends.append(0)
                    self.visits.append(0)
                arc[0] += 1
                state = arc[1]
            self.visits[state] += 1
            self.ends[state] += 1
        self.kept = kept = dict.fromkeys([0])
        while children := [(state, char) for state in kept for char, (_, to) in sorted(self.arcs[state].items()) if to not in kept]:
            for state, char in children:
                arc = self.arcs[state][char]
                same = next((k for k in kept if self.compatible(k, arc[1])), None)
                if same is None:
                    kept[arc[1]] = None
                else:
                    old, arc[1] = arc[1], same
                    self.fold(same, old)
        self.logs = [  # by state: by known character log probability and next state, the same for others, log probability of the end
            ({c: (math.log((n + 0.01) / (v + 1)), to) for c, (n, to) in arcs.items()}, (math.log(0.01 / (v + 1)), 0), math.log((e + 0.01) / (v + 1)))
            for arcs, v, e in zip(self.arcs, self.visits, self.ends)
        ]

    def compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.visits[a], self.visits[b]
            bound = self.margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for char in self.arcs[a].keys() | self.arcs[b].keys():
                x, y = self.arcs[a].get(char), self.arcs[b].get(char)
                if abs((x[0] if x else 0) / n - (y[0] if y else 0) / m) > bound:
                    return False
                if x and y:
                    todo.append((x[1], y[1]))
        return True

    def fold(self, into: int, tree: int) -> None:
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for char, (n, state) in self.arcs[b].items():
                if char in self.arcs[a]:
                    self.arcs[a][char][0] += n
                    todo.append((self.arcs[a][char][1], state))
                else:
                    self.arcs[a][char] = [n, state]

    def likelihood(self, text: str, least: float = -math.inf) -> float:
        """Mean log probability of the characters and the end; minus infinity as soon as it must be below ``least``."""
        state, total, enough = 0, 0.0, least * (len(text) + 1)
        for char in text:
            known, other, _ = self.logs[state]
            log, state = known.get(char, other)
            total += log
            if total < enough:
                return -math.inf
        return (total + self.logs[state][2]) / (len(text) + 1)


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, secret) of what the fixed patterns find."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in LONG_HEX.finditer(text)]
    return sorted(found)


def other_runs(text: str, base: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int, int, str]]:
    """Runs of credential characters in what the ``base`` spans leave of the text."""
    at = 0
    for start, _, end, _ in [*base, (len(text), 0, 0, "")]:
        if at < start:
            yield from ((m.start(), 3, m.end(), m[0]) for m in CANDIDATE.finditer(text, at, start))
        at = max(at, end)


def find_secrets(docs: DataFrame, examples: int = 300, longest: int = 200, fewest: int = 10) -> DataFrame:
    """Secrets in every text of ``docs`` (doc_id, text); a null text has none.

    The fixed patterns label credentials. For each kind an automaton is inferred from up to
    ``examples`` distinct ones of at most ``longest`` characters. Kinds with less than ``fewest``
    distinct ones share an automaton; if they have less together, they teach no format and only
    the fixed patterns find them. Every other run of credential characters, from the length of
    the shortest labelled credential on, is scored by all automata against the characters of all
    such runs; it is a secret of kind ``format`` when it is as likely as all but the oddest
    twentieth of the labelled ones. Positions count code points.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        usual: Counter[str] = Counter()
        for batch in batches:
            known = set()
            for text in batch["text"]:
                base = base_spans(text or "")
                known.update((kind, value) for _, kind, _, value in base if len(value) <= longest)
                usual.update("".join(x[3] for x in other_runs(text or "", base)))
            yield pd.DataFrame([(*x, 1) for x in known], columns=["kind", "value", "n"])
        yield pd.DataFrame([(3, *x) for x in usual.items()], columns=["kind", "value", "n"])

    learned = docs.select("text").mapInPandas(learn, "kind int, value string, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    learned = stored(learned, "credentials")

    def sample(kind: int) -> list[str]:
        return [r.value for r in learned.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(examples).collect()]

    kinds = [sample(kind) for kind in range(3)]
    rare = [value for values in kinds if len(values) < fewest for value in values]
    labelled = [values for values in (*kinds, rare) if len(values) >= fewest]
    usual = Counter(map(chr, range(33, 127))) + Counter({r.value: r.n for r in learned.where("kind = 3").collect()})
    every = sum(usual.values())
    ordinary = {c: math.log(n / every) for c, n in usual.items()}

    def usual_likelihood(text: str) -> float:
        return sum(map(ordinary.__getitem__, text)) / len(text)

    formats = []
    for values in labelled:
        automaton = Automaton(values[::2])
        own = np.array([automaton.likelihood(v) for v in values[1::2]])
        gain = own - [usual_likelihood(v) for v in values[1::2]]
        formats.append((automaton, max(0.2, float(np.quantile(gain, 0.05))), float(np.quantile(own, 0.05)) - SLACK))

    def secret(text: str) -> bool:
        usually = usual_likelihood(text)
        return any(automaton.likelihood(text, least := max(usually + gain, own)) >= least for automaton, gain, own in formats)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base = base_spans(text or "")
                more = [x for x in other_runs(text or "", base) if secret(x[3])]
                joined = [",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in xs) for xs in (base, sorted([*base, *more]))]
                found = Counter(kind for _, kind, _, _ in base)
                rows.append((found[0], found[1], found[2], hashlib.sha256(joined[0].encode()).hexdigest(), joined[1]))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"]).assign(doc_id=batch["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(judge, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark, lake: str) -> DataFrame:
    """Secrets in every document of the lake."""
    return find_secrets(spark.read.parquet(f"{lake}/documents.parquet"))
