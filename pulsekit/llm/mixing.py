"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.llm.tables import stored, word_count


#: Steps into which each doubling of a sampling key is divided to count rows.
STEPS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Word budget of each source (source, source_size).

    Sources take ``weights`` in turn, by code point with null last, and divide ``share``
    times all words. No budget exceeds ``most`` times its source: with sources in order
    of the budget per weight at which they fill up, a source is full when its even share
    of what the earlier ones leave would overfill it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
    cap = F.col("source_size") * F.lit(float(most))
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / weight_left).withColumn("full", cap <= F.col("level") * F.col("weight"))
    even = F.min(F.when(~F.col("full"), F.struct(cap / F.col("weight"), F.col("level"))).otherwise(None)).over(everything)["level"]
    return level.select("source", "source_size", F.when(F.col("full"), cap).otherwise(even * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, quality: Column, **options) -> DataFrame:
    """How often each document (doc_id, text, source) enters the mix; ``options`` as in ``mix_sized``.

    A null text has no words and adds none; a null source is a source of its own.
    """
    return mix_sized(docs.select("doc_id", "source", word_count().alias("size"), quality.alias("quality")), **options)


def binned(rated: DataFrame, bin_rows: int) -> DataFrame:
    """``rated`` (source, key) with a ``bin`` per row: within each source, bins follow the keys and hold about ``bin_rows`` rows.

    Rows are counted in narrow steps of the key's logarithm, whatever the keys' distribution.
    Inside a step the keys lie almost evenly, so it is divided in proportion.
    """
    spot = F.log2("key") * STEPS
    rows = rated.withColumn("spot", spot).withColumn("step", F.floor("spot"))
    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = rows.groupBy("source", "step").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    place = F.col("before") + (F.col("spot") - F.col("r.step")) * F.col("n")
    joined = rows.alias("r").join(steps.alias("s"), F.expr("r.source <=> s.source and r.step = s.step"))
    return joined.select(*(F.col(f"r.{c}") for c in rated.columns), F.floor(place / bin_rows).alias("bin"))


def mix_sized(
    sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
    most: float = 2.0, bin_rows: int = 20_000, seed: int = 17,
) -> DataFrame:
    """How often each document (doc_id, source, size in words, quality) enters the mix.

    A source's budget first pays for complete epochs. The rest goes to the documents
    with the smallest exponential keys, drawn at a rate of their quality (positive;
    null is 1), until the next document would miss the budget by more than it helps.
    Keys come from doc_id and ``seed``, so reruns agree. Keys are cut into bins of
    about ``bin_rows`` rows and only bins are summed per source, so a source of any size is spread over tasks.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rated = stored(
        sized.select("doc_id", "source", "size", (-F.log(uniform) / F.coalesce("quality", F.lit(1.0))).alias("key")), "mix"
    )
    rated = binned(rated, bin_rows)
    by_bin = rated.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(by_bin.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_bin.select("source", "bin", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)).alias("start"))
    plan = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "target")
    within = Window.partitionBy("source", "bin").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = rated.withColumn("through", F.sum("size").over(within))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    return (
        summed.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.bin = p.bin"))
        .select("doc_id", "d.source", "size", "source_size", "target", "start", "through", epochs.alias("epochs"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("times", F.col("epochs") + (F.col("start") + F.col("through") - F.col("size") / 2 < F.col("rest")).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "times")
    )


def rated_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Words and quality of each document: 2 if labelled good, 0.5 if bad, else 1.

    Words are counted before the join, so no text is shuffled.
    """
    good = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rate = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    return sized.join(good, "doc_id", "left").withColumn("quality", rate)


def source_mix(spark, lake: str) -> DataFrame:
    """The words each document of the lake gives to the training mix."""
    return mixed(spark, spark.read.parquet(f"{lake}/documents.parquet"), lake).drop("times", "source")


def mixed(spark, docs: DataFrame, lake: str) -> DataFrame:
    labels = spark.read.parquet(f"{lake}/labels.parquet")
    return mix_sized(rated_sizes(docs, labels))


def repeated_documents(spark, docs: DataFrame, lake: str) -> DataFrame:
    """``docs`` with each row as often as the mix takes it.

    Rows with the same doc_id, source and size are taken equally often.
    """
    own = ["doc_id", "source", "size"]
    times = mixed(spark, docs, lake).groupBy(own).agg(F.max("times").alias("times")).where("times > 0")
    rows = docs.select(F.struct("*").alias("row"), *(F.col(c).alias(f"own_{c}") for c in own[:2]), word_count().alias("own_size"))
    same = [rows[f"own_{c}"].eqNullSafe(times[c]) for c in own]
    return rows.join(times, same).select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
