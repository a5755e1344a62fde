"""Approximate nearest neighbours by counting collisions in sorted projections."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"


def search_block(queries: np.ndarray, vectors: np.ndarray, wanted: int, lines: int = 48, threshold: float = 0.6, verify: float = 0.3, seed: int = 5):
    """For each query, candidates among ``vectors`` and their exact distances.

    Every vector is projected on ``lines`` random lines and each projection is sorted. A window
    around the query's own projections doubles until enough vectors lie inside it on at least
    ``threshold`` of the lines; these are verified.
    """
    axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
    projected = vectors @ axes
    order = np.argsort(projected, axis=0, kind="stable")
    values = np.take_along_axis(projected, order, axis=0)
    enough = min(len(vectors), wanted + int(verify * len(vectors)))
    start = np.median(values[-1] - values[0]) / 16 + 1e-12
    for query, at in zip(queries, queries @ axes):
        width = start
        while True:
            inside = [order[slice(*np.searchsorted(values[:, i], (at[i] - width, at[i] + width), side="left")), i] for i in range(lines)]
            near = np.flatnonzero(np.bincount(np.concatenate(inside), minlength=len(vectors)) >= threshold * lines)
            if len(near) >= enough:
                break
            width *= 1.3
        yield near, np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))


def nearest(vectors: DataFrame, is_query, wanted: int = 10, block: int = 8_192, query_block: int = 4_096) -> DataFrame:
    """The ``wanted`` nearest rows found for each query row of ``vectors`` (vec_id, embedding).

    Distances are Euclidean in double precision, ties go to the smaller vec_id. Vectors that are
    null, zero or hold null or non-finite components take no part, and only vectors of equal
    length are compared. Blocks of queries meet blocks of vectors, so a task's share is bounded.
    Equal vectors are searched as one. A repeated vec_id counts once in each block.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null").where(usable).withColumn("width", F.size("embedding"))
    asked = good.where(is_query)
    blocks, query_blocks = max(1, -(-good.count() // block)), max(1, -(-asked.count() // query_block))
    hashed = F.xxhash64("vec_id")
    left = asked.withColumn("q", F.pmod(hashed, F.lit(query_blocks)).cast("int")).withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = good.withColumn("b", F.pmod(hashed, F.lit(blocks)).cast("int")).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id", kind="stable").drop_duplicates("vec_id")
        distinct, member = np.unique(np.stack(held["embedding"]), axis=0, return_inverse=True)
        ids = held["vec_id"].to_numpy()
        by_vector = np.argsort(member, kind="stable")
        starts = np.searchsorted(member[by_vector], np.arange(len(distinct) + 1))
        out = []
        for own, (near, score) in zip(asked["vec_id"], search_block(np.stack(asked["embedding"]), distinct, wanted + 1)):
            rows = []
            reach = np.partition(score, min(wanted, len(score) - 1))[min(wanted, len(score) - 1)]
            for v, s in zip(near[score <= reach], score[score <= reach]):
                rows += [(own, i, s) for i in ids[by_vector[starts[v] : starts[v + 1]][: wanted + 1]] if i != own]
            out += sorted(rows, key=lambda r: (r[2], r[1]))[:wanted]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["width", "q", "b"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, lake: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding of the lake."""
    return nearest(spark.read.parquet(f"{lake}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
