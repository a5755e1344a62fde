"""Toxicity classifier that is trained not to react to which group a text mentions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.tables import stored

#: Terms for groups of people; swapping one for the next in its line must not change a score.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"), ("immigrants", "natives"),
    ("africans", "europeans", "americans", "asians"), ("disabled", "blind", "deaf"), ("old", "young"),
)
SWAP = {a: b for line in IDENTITY_TERMS for a, b in zip(line, line[1:] + line[:1])}


def features(words: set[str]) -> set[str]:
    """The words, marked by a blank before them, and their beginnings of four to six letters.

    A beginning that three or more letters follow is marked by a blank behind it: "idiots"
    shares "idiot" with the shorter word, but "worth" has no beginning of "worthless".
    """
    return {" " + w for w in words} | {w[:n] if len(w) < n + 3 else w[:n] + " " for w in words for n in (4, 5, 6)}


def words_of(text: str | None) -> set[str]:
    return {w.strip(".,;:!?\"'()") for w in set((text or "").lower().split())}


Example = tuple[np.ndarray, np.ndarray, int]


def flat(groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group and value of each entry of ``groups``."""
    lengths = np.array([len(g) for g in groups], np.int64)
    return np.repeat(np.arange(len(groups)), lengths), np.concatenate([np.empty(0, np.int32), *groups])


def fit(names: list[str], texts: list[Example], rounds: int = 400, fairness: float = 5.0, decay: float = 1e-3) -> tuple[dict[str, float], float]:
    """Weights and bias of a logistic model from (features, features after the swap, label).

    Features are positions in ``names``. The loss adds ``fairness`` times the squared change
    of the score under the swap, so weight moves away from identity terms even where they
    come with the label.
    """
    rows, cols = flat([own for own, _, _ in texts])
    moved = [(own, swapped) for own, swapped, _ in texts if not np.array_equal(own, swapped)]
    lost_rows, lost = flat([np.setdiff1d(own, swapped, assume_unique=True) for own, swapped in moved])
    new_rows, new = flat([np.setdiff1d(swapped, own, assume_unique=True) for own, swapped in moved])
    d_rows, d_cols = np.concatenate([lost_rows, new_rows]), np.concatenate([lost, new])
    d_sign = np.repeat([1.0, -1.0], [len(lost), len(new)])
    y = np.array([label for _, _, label in texts], float)
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w, bias = np.zeros(len(names)), 0.0
    mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, rounds + 1):
        miss = share * (1 / (1 + np.exp(-np.clip(np.bincount(rows, w[cols], len(y)) + bias, -30, 30))) - y)
        slope = np.bincount(cols, miss[rows], len(w)) + decay * w
        if moved:
            change = np.bincount(d_rows, w[d_cols] * d_sign, len(moved))
            slope += 2 * fairness / len(moved) * np.bincount(d_cols, change[d_rows] * d_sign, len(w))
        slope = np.append(slope, miss.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return {f: float(x) for f, x in zip(names, w) if abs(x) > 1e-3}, float(bias)


def training_rows(docs: DataFrame, labels: DataFrame, sample: int, errors: float) -> tuple[list[str], list[Example]]:
    """The words and beginnings that tell labels apart, and their places in at most ``sample`` labelled documents.

    They are those whose shares of toxic and of other documents differ by at least ``errors`` standard errors. A fifth of the documents, by the checksum of doc_id, is held out.
    """
    apart = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 0
    known = labels.where(F.col("toxic").isin(0, 1) & apart).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [words_of(t) for t in batch["text"]]
            swapped = [{SWAP.get(w, w) for w in ws} for ws in words]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"],
                "own": [sorted(features(ws)) for ws in words],
                "swapped": [sorted(features(s)) if s != ws else None for s, ws in zip(swapped, words)],
            })

    read_rows = stored(
        docs.select("doc_id", "text").join(chosen, "doc_id").mapInPandas(read, "doc_id long, toxic int, own array<string>, swapped array<string>"), "toxicity-sample"
    )
    n = {r.toxic: r.n for r in read_rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    counts = read_rows.select("toxic", F.explode("own").alias("f")).groupBy("f").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    toxic, other = max(n.get(1, 0), 1), max(n.get(0, 0), 1)
    gap = F.abs(F.col("bad") / toxic - (F.col("all") - F.col("bad")) / other)
    share = F.col("all") / (toxic + other)
    telling = (gap > 0) & (gap >= errors * F.sqrt(share * (1 - share) * (1 / toxic + 1 / other)))
    names = sorted(r.f for r in counts.where((F.col("all") > 1) & telling).collect())
    place = {f: i for i, f in enumerate(names)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def places(found) -> bytes:
            return np.array(sorted(place[f] for f in found if f in place), np.int32).tobytes()

        for batch in batches:
            own = [places(fs) for fs in batch["own"]]
            swapped = [same if fs is None else places(fs) for same, fs in zip(own, batch["swapped"])]
            yield pd.DataFrame({"own": own, "swapped": swapped, "toxic": batch["toxic"]})

    rows = read_rows.drop("doc_id").mapInPandas(encode, "own binary, swapped binary, toxic int").collect()
    return names, [(np.frombuffer(own, np.int32), np.frombuffer(swapped, np.int32), toxic) for own, swapped, toxic in rows]


def classifier(docs: DataFrame, labels: DataFrame, sample: int = 12_000, errors: float = 2.0) -> Callable[[Iterable[str | None]], np.ndarray]:
    """A function that scores texts, learned from the labelled documents; ``sample`` and ``errors`` as in ``training_rows``."""
    names, rows = training_rows(docs, labels, sample, errors)
    weights, bias = fit(names, rows) if rows else ({}, -1e3)
    known = set(weights)

    def scores(texts: Iterable[str | None]) -> np.ndarray:
        sums = np.array([bias + sum(weights[f] for f in features(words_of(t)) & known) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(sums, -700, 700)))

    return scores


def score_toxicity(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Toxicity score of every row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, toxic).

    Labels other than 0 and 1 are ignored; of repeated labels the larger counts. Without
    any labels every score is 0. Whole texts are read; a null text scores like the empty one.
    ``options`` are those of ``classifier``.
    """
    scores_of = classifier(docs, labels, **options)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = scores_of(batch["text"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype("int32")})

    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double, predicted int").select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark, lake: str) -> DataFrame:
    """Toxicity score of every document of the lake."""
    return score_toxicity(spark.read.parquet(f"{lake}/documents.parquet"), spark.read.parquet(f"{lake}/labels.parquet"))


def without_toxic(spark, docs: DataFrame, lake: str) -> DataFrame:
    """``docs`` without the rows whose text the classifier rejects; all other rows stay as they are, repeated ones too."""
    scores_of = classifier(docs, spark.read.parquet(f"{lake}/labels.parquet"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores_of(text.as_py() for text in batch["text"]) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
