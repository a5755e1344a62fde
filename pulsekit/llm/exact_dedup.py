"""Exact duplicates by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.llm.tables import full_text, kept_rows, stored

#: A white-space run that is not already one single space.
LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def clean_text() -> Column:
    """The text with one space for each run of white space."""
    return F.regexp_replace(full_text(), LOOSE_SPACE, " ")


def merge_runs(runs: DataFrame) -> DataFrame:
    """Put the rows of each ``run`` in digest order and keep the smallest keep_id of each digest, with the sum of group_size.

    ``runs`` has one row per digest of each run that goes into the merge, so no digest has more rows than runs meet.
    """
    same = Window.partitionBy("run", "text_sha256", "proof")
    ranked = runs.withColumn("place", F.row_number().over(same.orderBy(F.col("keep_id").asc_nulls_last())))
    return ranked.withColumn("group_size", F.sum("group_size").over(same)).where("place = 1").drop("place")


def duplicate_groups(docs: DataFrame, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the smallest doc_id with an equal text.

    Texts are equal when they match after each white-space run becomes one space; a
    null text equals the empty one. Each document belongs to one of ``runs`` runs.
    A run is first reduced to one row per digest, then ``fan_in`` runs are sorted together
    per round, keeping the smallest identifier, until one is left. An independent second hash
    travels with the digest and must agree in every merge. The way back goes through
    the runs as well, so the rows of a text with very many copies stay spread over them.
    Rows that repeat a doc_id and its text share one verdict; other columns are ignored.
    """
    digests = stored(
        docs.select("doc_id", clean_text().alias("clean")).select(
            "doc_id",
            F.sha2("clean", 256).alias("text_sha256"),
            F.xxhash64("clean").alias("proof"),
            F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
        ),
        "digests",
    )
    text_key = ["text_sha256", "proof"]
    leaves = digests.groupBy(*text_key, "run").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    merged = leaves
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = merge_runs(merged.withColumn("run", F.floor(F.col("run") / fan_in)))
    verdicts = leaves.select(*text_key, "run").join(merged.drop("run"), text_key)
    return digests.join(verdicts, [*text_key, "run"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that of the smallest doc_id.

    Different texts under one doc_id, or under none, all stay. A null text equals the empty one.
    """
    verdicts = duplicate_groups(docs).select("doc_id", F.col("text_sha256").alias("key"), "kept")
    return kept_rows(docs, F.sha2(clean_text(), 256), verdicts)


def exact_duplicates(spark, lake: str) -> DataFrame:
    """Every document of the lake with the document that stays for its text."""
    return duplicate_groups(spark.read.parquet(f"{lake}/documents.parquet"))
