"""Token ids of a corpus as flat binary files with document offsets."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsekit.llm.tables import slices
from pulsekit.session import work_dir

#: Stands for a null doc_id in the files.
NO_ID = -(1 << 63)
#: Characters of the words whose ids a Python worker remembers, about.
REMEMBERED = 5_000_000


class Encoder:
    """Ids of whole texts as packed integers. Each word is encoded once and remembered, where that can't change the ids.

    A byte-level tokenizer always begins a new piece at a single space between other characters, so
    the ids of a text are those of its words, each with the space before it. Texts with other white
    space around a space, and all texts of other tokenizers, are encoded as a whole.
    """

    def __init__(self, path: str, width: int):
        self.tokenizer, self.kind = Tokenizer.from_file(path), f"<u{width}"
        self.known: dict[str, bytes] = {}
        self.held = 0
        settings = json.loads(self.tokenizer.to_str())
        first, added = settings["pre_tokenizer"] or {}, settings["added_tokens"]
        plain = first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"]
        changed = any(settings[k] for k in ("normalizer", "truncation", "padding")) or settings["model"].get("dropout")
        self.by_word = plain and not changed and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added)
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}  # a character stands for a byte
        sizes |= {t["id"]: len(t["content"].encode()) for t in added}
        self.sizes = np.zeros(max(sizes, default=0) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(code.ids, self.kind).tobytes() for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> list[str]:
        """Remember the ids of new words, which are encoded as one line and told apart by their bytes."""
        new = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        if not new:
            return new
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(new)], add_special_tokens=False)[0].ids, self.kind)
        ends = np.cumsum([1 + (len(w) if w.isascii() else len(w.encode())) for w in new])
        reached = np.cumsum(self.sizes[ids])
        at = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or (reached[at] != ends).any():
            return []  # the tokenizer leaves bytes out
        packed, last = ids.tobytes(), ((at + 1) * ids.itemsize).tolist()
        self.known.update(zip(new, map(packed.__getitem__, map(slice, [0, *last], last))))
        return new

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self.whole(texts)
        split = [text.split(" ") for text in texts]
        new = self.learn(set().union(*(words[1:] for words in split)).difference(self.known))
        codes = self.whole([words[0] for words in split])
        for i, words in enumerate(split):
            try:
                codes[i] += b"".join(map(self.known.__getitem__, words[1:]))
            except KeyError:
                codes[i] = self.whole([texts[i]])[0]
        if self.held > REMEMBERED:
            for word in new:
                del self.known[word]
        else:
            self.held += sum(map(len, new))
        return codes


@lru_cache(1)
def encoder(path: str, width: int, changed: float) -> Encoder:
    """The encoder of a file last ``changed`` at that time, kept for the next tasks of this Python worker."""
    return Encoder(path, width)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, width: int = 2) -> list[tuple[int, int]]:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order; return (part, tokens).

    Each part has a flat file of unsigned integers of ``width`` bytes, and files of 64-bit
    offsets and doc_ids. Every document ends with ``end_id``; a null text is the end alone.
    Files appear under their names only when complete, so a repeated task does no harm.
    Rows that repeat a doc_id are written one after the other, null doc_ids first; an empty
    table gives parts without tokens.
    ``tokenizer`` is read on every executor; ``folder`` must be shared by all of them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core already has a task
        store, base = fs.FileSystem.from_uri(folder)
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        names = {kind: f"{base}/{kind}-{part:06d}" for kind in ("tokens", "offsets", "ids")}
        files = {kind: store.open_output_stream(f"{name}.{attempt}") for kind, name in names.items()}
        codes_of, at, end = encoder(tokenizer, width, os.path.getmtime(tokenizer)).encode, 0, np.array([end_id], f"<u{width}").tobytes()
        files["offsets"].write(np.zeros(1, "<i8").tobytes())
        for batch in batches:
            texts = slices([t or "" for t in batch["text"]])  # an encoding takes far more memory than its text
            codes = (code for some in texts for code in codes_of(some))
            for doc_id, code in zip(batch["doc_id"], codes):
                at += len(code) // width + 1
                files["tokens"].write(code + end)
                files["offsets"].write(np.int64(at).tobytes())
                files["ids"].write(np.int64(NO_ID if pd.isna(doc_id) else doc_id).tobytes())
        for kind, name in names.items():
            files[kind].close()
            store.move(f"{name}.{attempt}", name)
        yield pd.DataFrame({"part": [part], "tokens": [at]})

    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return sorted(map(tuple, ordered.mapInPandas(run, "part int, tokens long").collect()))


def read_tokens(spark, folder: str, parts: list[tuple[int, int]], width: int = 2) -> DataFrame:
    """Start, length and checksum of each document, from the memory-mapped files; a part's base is the sum of the parts before it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        if isinstance(store, fs.LocalFileSystem):
            store = fs.LocalFileSystem(use_mmap=True)
        for batch in batches:
            for part, base in zip(batch["part"], batch["base"]):
                whole = {k: np.frombuffer(store.open_input_file(f"{root}/{k}-{part:06d}").read(), "<i8") for k in ("offsets", "ids")}
                tokens = store.open_input_file(f"{root}/tokens-{part:06d}")
                offsets, ids = whole["offsets"], whole["ids"]
                sums = [
                    zlib.crc32(np.frombuffer(tokens.read_at(int(b - a) * width, int(a) * width), f"<u{width}").astype("<u4").tobytes())
                    for a, b in zip(offsets, offsets[1:])
                ]
                yield pd.DataFrame({"doc_id": ids, "start": base + offsets[:-1], "n_tokens": np.diff(offsets), "ids_crc32": np.array(sums, np.int64)})

    bases = np.cumsum([0, *(n for _, n in parts)]).tolist()
    rows = [(part, base) for (part, _), base in zip(parts, bases)]
    listed = spark.createDataFrame(rows, "part int, base long").repartition(max(1, len(rows)), "part")
    read = listed.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def token_index(spark, lake: str) -> DataFrame:
    """Encode the lake's documents into token files in the shared folder and read them back."""
    folder = work_dir(spark, "tokens")
    parts = write_tokens(spark.read.parquet(f"{lake}/documents.parquet"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, folder, parts)
