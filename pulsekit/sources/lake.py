"""Reading the raw logs and stored tables of a lake folder.

A lake folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder of files).  Readers check the declared schema before any
work starts, so a drifted upstream fails fast instead of producing wrong
numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsekit.sources import schemas


class SchemaMismatch(ValueError):
    """The input lacks a declared column or has it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, exact: bool = False) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present with its type.

    With ``exact`` the input may not carry extra columns either.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if exact:
        extra = sorted(set(actual) - {f.name for f in declared.fields})
        problems.extend(f"undeclared column {name}" for name in extra)
    if problems:
        raise SchemaMismatch("; ".join(problems))


def conform(df: DataFrame, declared: T.StructType, exact: bool = False) -> DataFrame:
    """Check ``df`` against ``declared`` and project it to the declared column order."""
    check_schema(df, declared, exact)
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed log with its declared columns."""
    return conform(read_table(spark, data_dir, "feed_actions"), schemas.FEED_ACTIONS)


def normalize_messages(raw: DataFrame) -> DataFrame:
    """Declared message columns, with the source's misspelt recipient column renamed."""
    return conform(raw, schemas.MESSAGE_ACTIONS_RAW).withColumnRenamed("reciever_id", "receiver_id")


def message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messenger log with ``receiver_id`` as the recipient column."""
    return normalize_messages(read_table(spark, data_dir, "message_actions"))


def cohort_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "cohort_slices"), schemas.COHORT_SLICES)


def notify_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "notify_outbox"), schemas.NOTIFY_OUTBOX)


def feed_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Feed events read as a stream from a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(schemas.FEED_ACTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def message_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Messages read as a stream, with ``receiver_id`` as the recipient column."""
    reader = spark.readStream.schema(schemas.MESSAGE_ACTIONS_RAW)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source).withColumnRenamed("reciever_id", "receiver_id")


def lake_stream_path(data_dir: str, name: str) -> str:
    """A path that a file stream can read for a lake table stored as one file or a folder."""
    base = table_path(data_dir, name)
    return base[:-1] + "[" + base[-1] + "]"

