"""Documents with nearly the same word shingles, by a blocked sparse product of documents and shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.llm.simhash import LOWER, components
from pulsekit.llm.tables import full_text, stored

#: Largest group in which each set is joined with the next larger one; in larger groups all are joined with the first.
CROWD = 4096
#: Shingles whose frequency is known to every task, at most.
COMMON = 1 << 19
#: Slots for the ids of documents that are compared; 64 of them are a row of a broadcast table, whatever the corpus' size.
SLOTS = 64 << 18
#: Odd factors that mix the place of a part into its hash.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def shingles(text: str | None, width: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; of all words together if there are fewer."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return np.empty(0, np.int64)
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    ends = [*gaps, len(line)][min(width, len(words)) - 1 :]
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(line[i:j]) for i, j in zip([0, *(g + 1 for g in gaps)], ends)], np.uint64)).view(np.int64)


def digest_of(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def key_of(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big", signed=True)


def survey(docs: DataFrame, width: int, chunk: int = 4_000_000) -> DataFrame:
    """One row per document with its set's size and digest, and rows of shingles that repeat within a task's chunk."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def repeats() -> pd.DataFrame:
            gram, times = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            return pd.DataFrame({"gram": gram[times > 1], "times": times[times > 1]}).assign(doc_id=None, digest=None, key=None, n=None)

        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = shingles(text, width)
                digest = digest_of(grams)
                rows.append((digest, key_of(digest), len(grams)))
                held.append(grams)
                size += len(grams)
                if size > chunk:
                    yield repeats()
                    held, size = [], 0
            yield pd.DataFrame(rows, columns=["digest", "key", "n"]).assign(doc_id=batch["doc_id"].to_numpy(), gram=None, times=None)
        if held:
            yield repeats()

    columns = "doc_id long, digest binary, key long, n long, gram long, times long"
    return stored(docs.select("doc_id", "text").mapInPandas(run, columns), "shingle-survey")


def common_shingles(seen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and how often they were seen; ``COMMON`` of them at most."""
    totals = stored(seen.where("gram is not null").groupBy("gram").agg(F.sum("times").alias("times")), "common-shingles")
    levels = totals.groupBy(F.floor(F.log2("times")).alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect()
    least, known = 1 << 62, 0
    for r in levels:
        known += r.n
        if known > COMMON:
            break
        least = 1 << r.level
    found = totals.where(F.col("times") >= least).toArrow()
    gram, times = found["gram"].to_numpy(), found["times"].to_numpy()
    order = np.argsort(gram)
    return gram[order], times[order]


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Smallest size of each class, up to the second above ``largest``; sets that link are in the same class or in neighbouring ones."""
    least = [0, 1]
    while least[-2] <= largest:
        least.append(max(least[-1] + 1, least[-1] * 10_000 // percent**2))
    return np.array(least)


def rare_parts(grams: np.ndarray, often: np.ndarray, differing: int, salt: int) -> np.ndarray:
    """Hashes of the rarest parts of a set, one of which any set with at most ``differing`` other shingles has too.

    All shingles are dealt by hash into half as many parts again as may differ. A part is as rare as its
    rarest shingle. Of the parts that two such sets have in common, the rarest is among the ``differing + 1``
    rarest of both, as fewer than that can stand before it.
    """
    count = differing + 1 + max(1, differing // 2)
    values = grams.view(np.uint64)
    part = (values % np.uint64(count)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    filled, starts = np.unique(part[order], return_index=True)
    content, rarity = np.zeros(count, np.uint64), np.full(count, np.iinfo(np.int64).max)
    content[filled] = np.add.reduceat(values[order], starts)
    rarity[filled] = np.minimum.reduceat(often[order], starts)
    first = np.lexsort((content, rarity))[: differing + 1]
    return ((content[first] ^ (first.astype(np.uint64) * MIX[0] + np.uint64(salt))) * MIX[1]).view(np.int64)


def leading_parts(docs: DataFrame, width: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The rare parts of each set, of which two sets that link have one in common: (part, key, n)."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, times = shared.value
        least = size_classes(percent, 1 << 20)
        for batch in batches:
            done, out = set(), []
            for text in batch["text"]:
                grams = shingles(text, width)
                n = len(grams)
                key = key_of(digest_of(grams))
                if key in done or not n:
                    continue
                done.add(key)
                if n >= least[-2]:
                    least = size_classes(percent, n)
                at = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
                often = np.where(known[at] == grams, times[at], 0) if len(known) else np.zeros(n, np.int64)
                own = int(np.searchsorted(least, n, "right"))
                for upper in (own, own + 1):  # the class of the larger set of a pair
                    differing = 2 * (int(least[upper]) - 1) * (100 - percent) // (100 + percent)
                    if differing and 100 * n >= percent * least[upper - 1]:
                        parts = rare_parts(grams, often, differing, upper)
                        out.append((parts, np.full(len(parts), key), np.full(len(parts), n)))
            if out:
                yield pd.DataFrame(dict(zip(("part", "key", "n"), map(np.concatenate, zip(*out)))))

    return docs.select("text").mapInPandas(run, "part long, key long, n long")


def clusters(parts: DataFrame, percent: int) -> DataFrame:
    """Groups of sets outside which no set has a link: (key, cluster).

    Sets with a common part are joined in a row by size, with a gap where the next one is too large, or
    all with the first if they are many, which keeps paths short. Either way a set adds one link for each
    of its parts, however many others have it.
    """
    group = Window.partitionBy("part")
    ordered = group.orderBy("n", "key")
    following, first = F.lead(F.struct("key", "n")).over(ordered), F.first("key").over(ordered)
    met = parts.withColumn("next", following).withColumn("first", first).withColumn("members", F.count("*").over(group))
    near = F.when(100 * F.col("n") >= percent * F.col("next.n"), F.col("next.key"))
    links = met.select("key", F.when(F.col("members") <= CROWD, near).otherwise(F.col("first")).alias("other"))
    found = components(links.where("key != other").toDF("a", "b").distinct())
    return found.select(F.col("node").alias("key"), F.col("root").alias("cluster")).union(found.select("root", "root").distinct())


def product(sets: list[np.ndarray], probes: np.ndarray, cluster: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which the row-by-row product of ``probes`` with all sets connects."""
    size = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), size)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    by_column = rows[np.argsort(column, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(column))])
    own = np.concatenate([[0], np.cumsum(size)])
    label = np.arange(len(sets))
    for i in np.flatnonzero(probes):
        if (label[cluster == cluster[i]] == label[i]).all():
            continue
        columns = column[own[i] : own[i + 1]]
        lengths = starts[columns + 1] - starts[columns]
        offsets = np.repeat(starts[columns] - np.cumsum(lengths) + lengths, lengths)
        overlap = np.bincount(by_column[offsets + np.arange(len(offsets))], minlength=len(sets))
        linked = np.flatnonzero((overlap * (100 + percent) >= percent * (size + size[i])) & (label != label[i]))
        joined, first = np.unique(label[linked], return_index=True)
        for j in linked[first]:
            yield int(i), int(j)
        label[np.isin(label, joined)] = label[i]


def slot(doc_id: str) -> tuple[Column, Column]:
    """Row and bit of an id's slot."""
    at = F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(SLOTS))
    return F.floor(at / 64).alias("row"), F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))


def likely(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most rows that aren't the ``first`` of any member, so that a join need not move their texts."""
    row, bit = slot("first")
    taken = members.groupBy(row).agg(F.bit_or(bit).alias("taken"))
    row, bit = slot("doc_id")
    return docs.select("doc_id", "text").join(F.broadcast(taken), (row == F.col("row")) & (F.col("taken").bitwiseAND(bit) != 0), "left_semi")


def links_in_bins(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the digests of sets that share a bin; ``members`` holds (first, cluster, probe, bins)."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        found: dict[bytes, tuple[np.ndarray, bool, int]] = {}
        for text, probe, cluster in zip(frame["text"], frame["probe"], frame["cluster"]):
            grams = shingles(text, width)
            digest = digest_of(grams)
            found[digest] = grams, probe or digest in found and found[digest][1], cluster
        names, (sets, probes, cluster) = list(found), zip(*found.values())
        links = [(names[i], names[j]) for i, j in product(sets, np.array(probes), np.array(cluster), percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype=object)

    texts = docs.select("doc_id", full_text().alias("text"))
    placed = texts.join(members, texts["doc_id"].eqNullSafe(members["first"])).select("text", "cluster", "probe", F.explode("bins").alias("bin"))
    return placed.groupBy("bin").applyInPandas(run, "a binary, b binary")


def bins(count: Column, *own: Column) -> Column:
    """One bin for each number below ``count``, together with ``own``."""
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*(c if c is not None else i for c in own)))


def links_of(docs: DataFrame, members: DataFrame, width: int, percent: int, bin_size: int) -> DataFrame:
    """Links that connect all linked sets of each cluster.

    A cluster of more than ``bin_size`` shingles is cut into blocks. First each block is compared with
    itself and the first one. Sets that this leaves outside the cluster's largest group then meet all blocks.
    """
    total = members.agg(F.sum("n")).first()[0] or 0
    blocks = F.ceil(F.sum("n") / bin_size).cast("int").alias("blocks")
    placed = members.join(members.groupBy("cluster").agg(blocks), "cluster").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    placed = stored(placed, "overlap-blocks")
    docs = likely(docs, placed)
    small = F.array(F.pmod(F.xxhash64("cluster"), F.lit(total // bin_size + 1)))
    own = F.when(F.col("blocks") == 1, small).when(F.col("block") == 0, bins(F.col("blocks"), F.col("cluster"), None)).otherwise(F.array(F.xxhash64("cluster", "block")))
    links = stored(links_in_bins(docs, placed.select("first", "cluster", F.lit(True).alias("probe"), own.alias("bins")), width, percent), "overlap-links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    roots = components(links)
    grouped = stored(large.join(roots, large["digest"] == roots["node"], "left").withColumn("label", F.coalesce("root", "digest")).drop("node", "root"), "overlap-groups")
    main = grouped.groupBy("cluster", "label").agg(F.count("*").alias("members")).groupBy("cluster").agg(F.max_by("label", "members").alias("main"))
    strays = grouped.join(main, "cluster").where("label != main")
    parts = strays.groupBy("cluster").agg(F.ceil(F.sum("n") / bin_size).cast("int").alias("parts"))
    asked = strays.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    asked = asked.select("first", "cluster", F.lit(True).alias("probe"), bins(F.col("blocks"), F.col("cluster"), F.col("part"), None).alias("bins"))
    held = grouped.join(parts, "cluster").select("first", "cluster", F.lit(False).alias("probe"), bins(F.col("parts"), F.col("cluster"), None, F.col("block")).alias("bins"))
    return links.union(links_in_bins(docs, asked.union(held), width, percent))


def overlap_groups(docs: DataFrame, width: int = 3, percent: int = 90, bin_size: int = 500_000) -> DataFrame:
    """Set size and component of every row of ``docs`` (doc_id, text).

    A document's set holds its distinct ``width``-word shingles, A-Z in lower case; with fewer words it
    holds all of them as one. Two documents link when their common shingles are at least ``percent``
    percent of all that either has. A component is named after its smallest doc_id. Texts without
    words, null ones included, are alone. Equal sets are joined as one before any comparison.

    Sets that link differ in so few shingles that, dealt into parts, they have whole parts in common. The
    rarest parts of each set show which sets may link; only within clusters of these is the product of
    documents and shingles taken. Repeated rows get equal results; other columns are ignored.
    """
    seen = survey(docs, width)
    known = seen.where("digest is not null")
    classes = stored(known.groupBy("digest", "key", "n").agg(F.min("doc_id").alias("first")), "shingle-sets")
    near = clusters(leading_parts(docs, width, percent, common_shingles(seen)), percent)
    members = stored(classes.join(near, "key"), "overlap-members")
    roots = components(links_of(docs, members, width, percent, bin_size))
    grouped = classes.join(roots, classes["digest"] == roots["node"], "left").select("digest", "first", F.coalesce("root", "digest").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return known.join(grouped.join(named, "root").select("digest", "component_id"), "digest").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def overlapping_documents(spark, lake: str) -> DataFrame:
    """Component of every document of the lake by nine tenths of common three-word shingles."""
    return overlap_groups(spark.read.parquet(f"{lake}/documents.parquet"))
