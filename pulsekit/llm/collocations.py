"""Phrases whose words stand together more often than their parts would by chance."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.llm.tables import full_text, slices, stored

#: A-Z to lower case, ends of pieces to full stops.
PIECES = bytes(c + 32 if 65 <= c <= 90 else 46 if c in b".,;:!?\x0a\x0b\x0c\x0d" else c for c in range(256))
LONGEST = 5
#: Places are first counted in this many slots; phrases that share a slot are all counted again, so no result depends on it.
SLOTS = 1 << 26
#: Slots in one row.
CHUNK = 1 << 14
#: Rows of counts a task holds before it adds them up.
HELD = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


Test = Callable[[np.ndarray | None, np.ndarray], np.ndarray]


def grouped(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place and number of each distinct code, and for each place the rank of its code."""
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(codes) else np.empty(0, np.int64)
    counts = np.diff(np.r_[starts, len(codes)])
    rank = np.empty(len(codes), np.int32)
    rank[order] = np.repeat(np.arange(len(starts), dtype=np.int32), counts)
    return order[starts], counts, rank


def hash_of(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(lang.encode() + b" " + word)


class Shard:
    """Texts as one row of word numbers, with 0 wherever a piece ends or a word fails ``keep``."""

    def __init__(self, keep: Test | None = None):
        self.keep = keep
        self.clear()

    def clear(self) -> None:
        self.total: Counter[str] = Counter()
        self.parts: list[np.ndarray] = []
        self.numbers: dict[str, dict[bytes, int]] = {}
        self.names: list[tuple[str, bytes]] = [("", b"")]
        self.size = 0

    def add(self, lang: str, texts: list[str]) -> None:
        known = self.numbers.setdefault(lang, {b".": 0})
        encoded = [t.encode("utf-8", "replace") for t in texts]
        line = b" . ".join(t.translate(PIECES).replace(b".", b" . ") for t in encoded) + b" ."
        tokens = line.split()
        self.total[lang] += len(tokens) - tokens.count(b".")
        codes, words = pd.factorize(np.array(tokens, object))
        fresh = [w for w in words if w not in known]
        if self.keep:
            fresh = [w for w, kept in zip(fresh, self.keep(None, np.array([hash_of(lang, w) for w in fresh], np.uint64) * MIX)) if kept]
        for word in fresh:
            known[word] = len(self.names)
            self.names.append((lang, word))
        row = np.array([known.get(w, 0) for w in words], np.int32)[codes]
        self.parts.append(row[(row > 0) | (np.roll(row, 1) > 0)])  # one break in a row is enough
        self.size += sum(map(len, encoded))

    def places(self) -> Iterator[np.ndarray]:
        """For each length, the hashes of the phrases at all their places."""
        words = np.concatenate(self.parts)
        hashes = np.array([hash_of(*name) for name in self.names], np.uint64)
        at = np.flatnonzero(words)
        mixed = np.zeros(len(at), np.uint64)
        for step in range(LONGEST):
            whole = words[at + step] > 0
            at = at[whole]
            mixed = (mixed[whole] ^ hashes[words[at + step]]) * MIX
            yield mixed

    def phrases(self, keep: Test) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: where kept phrases first stand, how often they stand in the shard, and their hashes.

        ``keep`` tells from counts and hashes which phrases stay; longer ones are built only from these.
        """
        self.parts, self.numbers = [words := np.concatenate(self.parts)], {}
        hashes = np.array([hash_of(*name) for name in self.names], np.uint64)
        at, codes = np.flatnonzero(words).astype(np.int32), words[words > 0]
        label = np.full(len(words), -1, np.int32)
        for length in range(1, LONGEST + 1):
            first, counts, rank = grouped(codes)
            first = at[first]
            mixed = np.zeros(len(first), np.uint64)
            for step in range(length):
                mixed = (mixed ^ hashes[words[first + step]]) * MIX
            kept = keep(counts, mixed)
            yield length, first[kept], counts[kept], mixed[kept]
            label[:] = -1
            alive = kept[rank]
            label[at[alive]] = rank[alive]
            at = at[alive]
            at = at[label[at + 1] >= 0]
            codes = label[at].astype(np.int64) << 32 | label[at + 1]

    def text(self, length: int, first: np.ndarray) -> tuple[list[str], list[str]]:
        """Language and words of the phrases that stand at ``first``."""
        words = self.parts[0][first[:, None] + np.arange(length)]
        return [self.names[row[0]][0] for row in words], [b" ".join(self.names[w][1] for w in row).decode("utf-8", "replace") for row in words]


def shards(batches: Iterator[pa.RecordBatch], size: int, keep: Test | None = None) -> Iterator[Shard]:
    """The texts of a task in shards of ``size`` bytes or little more."""
    shard = Shard(keep)
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            for lang, texts in batch.slice(at, 100).to_pandas().groupby("lang")["text"]:
                for some in slices(texts.tolist()):
                    shard.add(lang, some)
                    if shard.size >= size:
                        yield shard
                        shard.clear()  # whoever read the shard still holds it
    if shard.size:
        yield shard


def counted_slots(texts: DataFrame, support: int, shard_bytes: int) -> DataFrame:
    """The places of all phrases by slot (chunk, seen), from each task; more than ``support`` places in a slot count as ``support``."""
    kind = np.min_scalar_type(support)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, kind)
        for shard in shards(batches, shard_bytes):
            for hashes in shard.places():
                slot, counts = np.unique((hashes % np.uint64(SLOTS)).astype(np.uint32), return_counts=True)
                seen[slot] = np.minimum(seen[slot] + counts, support)
        for chunk, part in enumerate(seen.reshape(-1, CHUNK)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "seen": [part.tobytes()]})

    return texts.mapInArrow(tally, "chunk long, seen binary")


def full_slots(counted: DataFrame, support: int) -> np.ndarray:
    """One bit for each slot: whether it has ``support`` places in all tasks together."""
    kind = np.min_scalar_type(support)

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CHUNK, np.int64)
        for seen in frame["seen"]:
            total += np.frombuffer(seen, kind)
        return pd.DataFrame({"chunk": frame["chunk"][:1], "bits": [np.packbits(total >= support, bitorder="little").tobytes()]})

    found = counted.groupBy("chunk").applyInPandas(add, "chunk long, bits binary").toArrow()
    bits = np.zeros((SLOTS // CHUNK, CHUNK // 8), np.uint8)
    for chunk, row in zip(found["chunk"].to_pylist(), found["bits"].to_pylist()):
        bits[chunk] = np.frombuffer(row, np.uint8)
    return bits.reshape(-1)


def added_up(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts (lang, length, phrase, f) with each phrase once, as long as the distinct ones fit in half of ``HELD`` rows."""
    held, size = [], 0

    def total() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held).group_by(["lang", "length", "phrase"], use_threads=False).aggregate([("f", "sum")])
        return table.rename_columns(["lang", "length", "phrase", "f"]).to_batches(max_chunksize=50_000)

    for batch in counts:
        held.append(batch)
        size += batch.num_rows
        if size > HELD:
            held = total()
            size = sum(b.num_rows for b in held)
            if size > HELD // 2:
                yield from held
                held, size = [], 0
    if held:
        yield from total()


def counted_phrases(texts: DataFrame, marks: np.ndarray, shard_bytes: int) -> DataFrame:
    """Places (lang, length, phrase, f) of the phrases with a marked slot, from each task; length 0 counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def rows(lang: list[str], length: int, phrase: list[str], f) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(lang, "string"), pa.array([length] * len(lang), "int32"), pa.array(phrase, "string"), pa.array(f, "int64")], ["lang", "length", "phrase", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value

        def candidate(_, hashes: np.ndarray) -> np.ndarray:
            slot = hashes % np.uint64(SLOTS)
            return (marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        for shard in shards(batches, shard_bytes, candidate):
            yield rows(list(shard.total), 0, [""] * len(shard.total), list(shard.total.values()))
            for length, first, counts, _ in shard.phrases(candidate):
                for at in range(0, len(first), 50_000):
                    lang, phrase = shard.text(length, first[at : at + 50_000])
                    yield rows(lang, length, phrase, counts[at : at + 50_000])

    return texts.mapInArrow(lambda batches: added_up(count(batches)), "lang string, length int, phrase string, f long")


def frequent_phrases(docs: DataFrame, support: int = 100, shard_bytes: int = 14_000_000) -> DataFrame:
    """Exact counts (lang, length, phrase, f) of all phrases of up to five words with ``support`` places in a language.

    Length 0 holds the number of all words. The texts are read twice, in shards. First each task adds
    the places of all its phrases to a fixed number of slots, chosen by hash, so what it reports does
    not grow with its texts. A phrase whose slot has fewer than ``support`` places in all can't have
    enough; the second pass counts the others. As every task reports most of the frequent phrases, a task
    reads many shards and adds up their counts. With some billions of words every slot is full of rare
    phrases, which stays right but costs more; raise ``support`` with the size of the corpus.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), full_text().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.coalesce(max(12, size // (16 * shard_bytes)))
    counted = counted_phrases(texts, full_slots(counted_slots(texts, support, shard_bytes), support), shard_bytes)
    return counted.groupBy("lang", "length", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= support) | (F.col("length") == 0))


def collocations(docs: DataFrame, support: int = 100, most: int = 2000, share: int = 100, **options) -> DataFrame:
    """The ``most`` best phrases of two to five words in each language of ``docs`` (lang, text).

    A phrase with ``a`` places is cut in two parts with ``l`` and ``r`` places where 1000 a n / (l r),
    rounded down, is smallest; n counts the language's words. A phrase is left out if a longer one
    that holds it has at least ``share`` percent of its places. Phrases end at punctuation and line
    ends; A-Z count as lower case. A null language is ``und``, a null text has no words, a repeated
    row counts again, and an empty table gives an empty result.
    """
    counted = stored(frequent_phrases(docs, support, **options), "phrases")
    words = F.split("phrase", " ")
    long = counted.where("length > 1").withColumn("words", words)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    inner = long.where("length > 2").withColumn("size", F.explode(F.expr("sequence(2, length - 1)"))).withColumn("start", F.explode(F.expr("sequence(1, length - size + 1)")))
    covered = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("f").alias("longer"))
    kept = long.join(covered, ["lang", "phrase"], "left").where(F.lit(share) * F.col("f") > 100 * F.coalesce("longer", F.lit(0)))
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, length - 1)"))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length")).alias("right")
    )
    places = counted.where("length between 1 and 4")
    sides = cuts.join(places.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        places.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]
    ).join(counted.where("length = 0").select("lang", F.col("f").alias("n")), "lang")
    score = F.expr("(1000BD * cast(a as decimal(18, 0)) * n) div (cast(l as decimal(19, 0)) * r)")
    best = sides.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, lake: str) -> DataFrame:
    """The best phrases of each language in the lake's documents."""
    return collocations(spark.read.parquet(f"{lake}/documents.parquet"))
