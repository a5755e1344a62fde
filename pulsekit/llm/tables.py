"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.session import work_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to the shared folder and read back, so lost executors cost no recomputation."""
    path = work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def full_text() -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def kept_rows(docs: DataFrame, key: Column, verdicts: DataFrame) -> DataFrame:
    """``docs`` without what ``verdicts`` (doc_id, key, kept; one for each row) drops.

    ``key`` tells texts under one doc_id apart, null ids included. Of rows that repeat both, one stays.
    """
    counted = verdicts.groupBy("doc_id", "key", "kept").agg(F.count("*").alias("copies"))
    special = stored(counted.where(~F.col("kept") | (F.col("copies") > 1)), "verdicts")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), key.alias("text_key"))

    def same(other: DataFrame) -> Column:
        return rows["id"].eqNullSafe(other["doc_id"]) & (rows["text_key"] == other["key"])

    found = rows.join(special, same(special), "left_anti")
    repeated = special.where("kept")
    if not repeated.isEmpty():
        found = found.union(rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["id", "text_key"]))
    return found.select("row.*")


def word_count() -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(full_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def slices(texts: list[str], size: int = 1 << 18) -> Iterator[list[str]]:
    """Consecutive texts that together just reach ``size`` characters; no text is cut."""
    held, length = [], 0
    for text in texts:
        held.append(text)
        length += len(text)
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held
