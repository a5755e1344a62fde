"""Near duplicates by SimHash fingerprints and a grid join on segment bit counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.tables import full_text, kept_rows, stored

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Two-bit segments: a fingerprint is 32 counts of 0, 1 or 2 set bits, 16 in each half.
PAIRS = np.uint64(0x5555555555555555)
#: Runs up to this length are compared pair by pair, longer ones by search from node to node.
SHORT_RUN = 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Majority bits of the hashes of all word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    ends = [*gaps, len(line)][min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], 42) for i, j in zip([0, *(g + 1 for g in gaps)], ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid cells of each fingerprint: (row, cell).

    Bit counts of fingerprints at most 4 bits apart differ by at most 4 in total, so by
    at most 2 in one of the halves. Both sides visit the cells one count away from their
    own there, and so meet.
    """
    counts = prints - ((prints >> np.uint64(1)) & PAIRS)
    rows, found = [], []
    everyone = np.arange(len(prints))
    for half in (0, 1):
        own = ((counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        rows.append(everyone)
        found.append(own * 2 + half)
        for segment in range(16):
            value = (own >> (2 * segment)) & 3
            for step, allowed in ((1, value < 2), (-1, value > 0)):
                rows.append(everyone[allowed])
                found.append((own[allowed] + (step << (2 * segment))) * 2 + half)
    return np.concatenate(rows), np.concatenate(found)


def links_in_run(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of one cell that verified distances connect."""
    waiting = prints
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            node = frontier.pop()
            near = np.bitwise_count(waiting ^ node) <= distance
            for other in waiting[near]:
                frontier.append(other)
                yield int(node), int(other)
            waiting = waiting[~near]


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``print`` that join all pairs within ``distance`` bits."""
    if distance > 4:
        raise ValueError("the grid covers distances up to 4 bits")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy(np.int64)
            row, cell = cells(values.view(np.uint64))
            yield pd.DataFrame({"cell": cell, "print": values[row]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, value = np.empty(0, np.int64), np.empty(0, np.uint64)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            new = batch["cell"].to_numpy(), batch["print"].to_numpy(np.int64).view(np.uint64)
            if not len(batch):
                continue
            held.append(new)
            if held[0][0][0] == new[0][-1]:
                continue  # one cell goes on
            cell, value = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(cell, cell[-1]))
            held = [(cell[cut:], value[cut:])]
            yield links(cell[:cut], value[:cut])
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    def links(cell: np.ndarray, value: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.empty(0, np.int64)
        lengths = np.diff(np.r_[starts, len(cell)])
        a, b = [], []
        for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
            for x, y in links_in_run(value[start : start + length], distance):
                a.append(x)
                b.append(y)
        pairs = [np.array([a, b], np.uint64).reshape(2, -1)]
        short = np.repeat(lengths <= SHORT_RUN, lengths)
        for step in range(1, SHORT_RUN):
            same = (cell[step:] == cell[:-step]) & short[step:]
            if not same.any():
                break
            x, y = value[:-step][same], value[step:][same]
            near = np.bitwise_count(x ^ y) <= distance
            pairs.append(np.array([x[near], y[near]]))
        x, y = np.concatenate(pairs, axis=1).astype(np.uint64).view(np.int64)
        return pd.DataFrame({"a": np.minimum(x, y), "b": np.maximum(x, y)}).drop_duplicates()

    gridded = prints.select("print").mapInPandas(spread, "cell long, print long")
    return gridded.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component, by alternating stars: (node, root)."""

    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = both.join(lowest, "a")
        if large:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"), "links")
    before = None
    while (now := state(edges)) != before:
        before, edges = now, stored(star(star(edges, True), False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint, component and text hash of every row of ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in at most ``distance`` bits; a component
    is named after its smallest doc_id. Equal fingerprints are joined as one before any
    comparison. Texts without words, null ones included, have fingerprint zero and link like others.
    Rows that repeat a doc_id each get their own result; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view(np.int64), "text_hash": batch["text_hash"]})

    printed = stored(docs.select("doc_id", "text", F.xxhash64(full_text()).alias("text_hash")).mapInPandas(run, "doc_id long, print long, text_hash long"), "fingerprints")
    classes = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "classes")
    roots = components(near_links(classes, distance))
    grouped = classes.join(roots, classes["print"] == roots["node"], "left").withColumn("root", F.coalesce("root", "print"))
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(named, "root").select("print", "component_id")
    return printed.join(members, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest doc_id of each component.

    If that doc_id has several texts in the component, all of them stay, but equal ones only once.
    So do texts without a doc_id, if no document of their component has one.
    """
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    verdicts = near_duplicate_groups(docs).select("doc_id", F.col("text_hash").alias("key"), kept)
    return kept_rows(docs, F.xxhash64(full_text()), verdicts)


def near_duplicates(spark, lake: str) -> DataFrame:
    """Near-duplicate component of every document of the lake."""
    return near_duplicate_groups(spark.read.parquet(f"{lake}/documents.parquet"))
