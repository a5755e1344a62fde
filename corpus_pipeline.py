"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.llm.exact_dedup import without_duplicates
from pulsekit.llm.mixing import repeated_documents
from pulsekit.llm.packing import pack_documents
from pulsekit.llm.simhash import without_near_duplicates
from pulsekit.llm.toxicity import without_toxic
from pulsekit.session import work_dir


def exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


#: Each stage takes (spark, docs, lake folder) and works on all that the one before kept.
STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", exact),
    ("near duplicates", near),
    ("source mix", repeated_documents),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the lake's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
