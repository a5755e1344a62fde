"""Pack documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.tables import word_count

LENGTHS = (1024, 2048, 4096, 8192)
#: Fixed cost of a sequence, in tokens; speaks against many short ones.
SEQUENCE_COST = 64
#: Length at which attention, whose cost grows with the square, costs as much as all else; speaks against long ones.
ATTENTION_LENGTH = 32_768
PACKED = "bin_id long, capacity int, position int, doc_id long, start long, length int"


def sequence_cost(length: int) -> float:
    return SEQUENCE_COST + length + length * length / ATTENTION_LENGTH


def filled(rising: list[int], left: int, room: int) -> int:
    """Tokens that the ``left`` smallest pieces can put into ``room``, each time the largest that fits."""
    total = 0
    while room and (left := bisect_right(rising, room, 0, left)):
        left -= 1
        total += rising[left]
        room -= rising[left]
    return total


def pack(pieces: Iterable[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int]]:
    """Bin of each piece and capacity of each bin, pieces given by falling length.

    A piece goes to the open bin it fills best. If it fits none, each permitted length is
    tried with the pieces that are left, and the one with the least cost per token in it is
    opened. At the end each bin shrinks to the smallest length that holds its contents.
    """
    pieces, placed, used = list(pieces), [], []
    rising = pieces[::-1]
    free, bins = 0, {}  # free: bit r is set while some bin has r tokens free
    for at, n in enumerate(pieces, 1):
        if fit := free >> n:
            room = n + (fit & -fit).bit_length() - 1
            b = bins[room].pop()
            if not bins[room]:
                free ^= 1 << room
        else:
            left = len(pieces) - at
            room = min((c for c in lengths if c >= n), key=lambda c: sequence_cost(c) / (n + filled(rising, left, c - n)))
            b = len(used)
            used.append(0)
        placed.append(b)
        used[b] += n
        if rest := room - n:
            bins.setdefault(rest, []).append(b)
            free |= 1 << rest
    return placed, [min(c for c in lengths if c >= u) for u in used]


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Sequences for ``docs`` (doc_id, text), measured in words: one row per piece of a document.

    Documents longer than the largest length are cut into pieces; together the pieces cover
    every word once. Rows are dealt evenly over the tasks whatever their keys, and each
    batch of a task is packed by itself, which bounds memory. Texts without words, null
    ones included, need no place and give no row. A repeated row is packed again.
    """
    longest = max(lengths)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            batch = batch.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
            placed, capacity = pack(batch["length"].tolist(), lengths)
            batch["capacity"] = [capacity[b] for b in placed]
            batch["bin_id"] = [base + b for b in placed]
            batch["position"] = batch.groupby("bin_id").cumcount()
            base += len(capacity)
            yield batch[["bin_id", "capacity", "position", "doc_id", "start", "length"]]

    sized = docs.select("doc_id", word_count().alias("words")).where("words > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("words") - 1, F.lit(longest).cast("long")))
    pieces = sized.withColumn("start", starts).withColumn("length", F.least(F.col("words") - F.col("start"), F.lit(longest)).cast("int"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.drop("words").repartition(tasks).mapInPandas(run, PACKED)


def packed_sequences(spark, lake: str) -> DataFrame:
    """Every document of the lake packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{lake}/documents.parquet"))
