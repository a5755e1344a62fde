"""Shards of near-equal bytes from a k-d tree over document metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.llm.tables import full_text, stored

#: Dimensions the tree may cut.
DIMENSIONS = ("by_size", "by_source", "by_lang")
#: Bits of a key looked at in one pass over the metadata.
BITS = 12


def metadata(docs: DataFrame) -> DataFrame:
    """Size, checksum and one sortable 63-bit key per dimension of each document.

    A key holds the coordinate (20 bits), then the text's checksum, then a hash of
    doc_id: equal texts stay neighbours, yet any group of ties can still be cut.
    """
    sized = docs.select(
        "doc_id", (F.octet_length(full_text()) + 8).cast("long").alias("size"),
        F.crc32(full_text().cast("binary")).alias("text_crc32"),
        *(F.crc32(F.coalesce(F.col(c), F.lit("")).cast("binary")).alias(c) for c in ("source", "lang")),
    )
    tie = F.shiftleft(F.shiftright("text_crc32", 10), 21).bitwiseOR(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 21)))
    places = (F.least(F.log2("size") / 40, F.lit(0.999999)) * (1 << 20), F.shiftright("source", 12), F.shiftright("lang", 12))
    keys = [F.shiftleft(p.cast("long"), 43).bitwiseOR(tie).alias(d) for p, d in zip(places, DIMENSIONS, strict=True)]
    return stored(sized.select("doc_id", "size", "text_crc32", *keys), "shard-metadata")


def choose(values: dict[int, object], kind: str) -> Column:
    """The value of the row's node."""
    pairs = [F.lit(x) for item in values.items() for x in item]
    return F.element_at(F.create_map(*pairs), F.col("node")).cast(kind)


def cut_points(placed: DataFrame, leaves: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For each node that still holds several leaves, its widest dimension and the weighted median there.

    The median is narrowed down by ``BITS`` bits a pass, until what is left at the cut is
    under a thousandth of a leaf; a pass returns at most 2**BITS sums for each node.
    """
    spans = [(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]
    rows = placed.where(F.col("node").isin(list(leaves))).groupBy("node").agg(F.sum("size").alias("bytes"), *spans).collect()
    widest = {r.node: max(range(len(DIMENSIONS)), key=lambda i, r=r: r[DIMENSIONS[i]]) for r in rows}
    if not rows:
        return {}
    total = {r.node: r.bytes for r in rows}
    goal = {r.node: r.bytes * (leaves[r.node] // 2) / leaves[r.node] for r in rows}
    prefix = dict.fromkeys(widest, 0)
    key = F.element_at(F.array(*DIMENSIONS), choose(widest, "int") + 1)
    for shift in range(63 - BITS, 0, -BITS):
        inside = placed.where(F.col("node").isin(list(widest))).withColumn("key", key)
        inside = inside.where(F.shiftright("key", shift + BITS) == choose(prefix, "long"))
        sums: dict[int, list] = {node: [] for node in widest}
        for r in inside.groupBy("node", F.shiftright("key", shift).alias("part")).agg(F.sum("size").alias("bytes")).collect():
            sums[r.node].append((r.part, r.bytes))
        fine = True
        for node, parts in sums.items():
            for part, size in sorted(parts):
                prefix[node] = part
                if goal[node] < size:
                    fine &= size * leaves[node] * 1000 <= total[node]
                    break
                goal[node] -= size
        if fine:
            break
    return {node: (widest[node], prefix[node] << shift) for node in widest}


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, slot_rows: int = 20_000) -> DataFrame:
    """Shard and gapless slot of every document (doc_id, text, source, lang).

    The tree halves its leaves at the weighted median of the widest dimension until
    ``shards`` leaves of near-equal bytes remain, or as many as ``target_bytes`` a leaf
    needs. A null text has no bytes; nulls in source and lang count as empty. Rows that
    repeat a doc_id get slots of their own. An empty table gives an empty result.
    """
    placed = metadata(docs).withColumn("node", F.lit(1))
    total = placed.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    shards = shards or max(1, -(-(total.bytes or 0) // target_bytes))
    leaves, first = {1: shards}, {1: 0}
    while open_nodes := {n: k for n, k in leaves.items() if k > 1}:
        cuts = cut_points(placed, open_nodes)
        for node, k in open_nodes.items():
            leaves |= {node: 1, 2 * node: k // 2, 2 * node + 1: k - k // 2}
            first |= {2 * node: first[node], 2 * node + 1: first[node] + k // 2}
        if not cuts:
            break
        at = F.element_at(F.array(*DIMENSIONS), choose({n: c[0] for n, c in cuts.items()}, "int") + 1)
        right = (at >= choose({n: c[1] for n, c in cuts.items()}, "long")).cast("int")
        placed = stored(placed.withColumn("node", F.coalesce(F.col("node") * 2 + right, F.col("node"))), "shard-level")
    parts = max(1, total.rows // (shards * slot_rows))
    placed = placed.withColumn("shard", choose(first, "int")).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return placed.withColumn("rank", rank).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - 1).alias("slot")
    )


def document_shards(spark, lake: str) -> DataFrame:
    """The lake's documents in 24 shards of near-equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{lake}/documents.parquet"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
