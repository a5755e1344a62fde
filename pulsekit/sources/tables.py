"""Stored tables: the slice report, the notification outbox and day-partitioned report tables.

Writes are idempotent: a day's partition is replaced with dynamic partition
overwrite (Spark stages the new files and swaps the partitions only when the
job commits, so a failed job leaves the table as it was), and the outbox only
receives keys it does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pulsekit.functions.time import literal
from pulsekit.session import checkpoint_root, work_dir
from pulsekit.sources import schemas

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def new_table_path(spark: SparkSession, label: str) -> str:
    """A fresh table location under the session's shared checkpoint folder."""
    return work_dir(spark, label)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_partitions(df: DataFrame, path: str, partition_cols) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def clear_partition(rows: DataFrame, path: str, column: str, value) -> None:
    """Leave the partition ``column = value`` (a date or time) without rows; ``rows`` gives the table's columns."""
    name = str(value).replace(":", "%3A")  # as Spark names the folder
    rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={name}")


def replace_partition(rows: DataFrame, path: str, column: str, value) -> None:
    """Replace the partition ``column = value`` (a date or time), also when there are no rows for it.

    The rows are computed before anything is written, so a failing job leaves the table as it was.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    if rows.isEmpty():
        clear_partition(rows, path, column, value)
    else:
        write_partitions(rows, path, [column])


def measure_type(spark: SparkSession, path: str) -> T.DataType:
    """Type of the measures a report table holds; 64-bit for one without files."""
    if not path_exists(spark, path):
        return T.LongType()
    try:
        return spark.read.parquet(path).schema[schemas.SLICE_MEASURES[0]].dataType
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return T.LongType()


def create_report_table(spark: SparkSession, path: str) -> None:
    """Create the empty slice report table, partitioned by ``event_date``, unless it exists."""
    if path_exists(spark, path):
        return
    spark.createDataFrame([], schemas.COHORT_SLICES).write.mode("ignore").partitionBy("event_date").parquet(path)


def read_report_table(spark: SparkSession, path: str, measures: T.DataType = T.IntegerType()) -> DataFrame:
    fields = [T.StructField(f.name, measures if f.name in schemas.SLICE_MEASURES else f.dataType) for f in schemas.COHORT_SLICES]
    return spark.read.schema(T.StructType(fields)).parquet(path).select(*schemas.COHORT_SLICES.fieldNames())


def checked_int32(col: str):
    """Cast a measure to the table's 32-bit type, failing the job on a value out of range."""
    c = F.col(col)
    fits = c.isNull() | ((c >= F.lit(INT32_MIN)) & (c <= F.lit(INT32_MAX)))
    return F.when(fits, c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{col} does not fit a 32-bit integer: "), c.cast("string")))
    ).cast("int").alias(col)


def as_report_rows(rows: DataFrame, measures: T.DataType = T.IntegerType()) -> DataFrame:
    """Slice rows in the report table's column order and types; 32-bit measures are checked."""
    return rows.select(
        F.col("event_date").cast("date"),
        F.col("dimension").cast("string"),
        F.col("dimension_value").cast("string"),
        *[checked_int32(m) if measures == T.IntegerType() else F.col(m).cast(measures).alias(m) for m in schemas.SLICE_MEASURES],
    )


def replace_report_days(rows: DataFrame, path: str) -> None:
    """Write the slice rows into the report table, replacing the days they cover."""
    write_partitions(as_report_rows(rows), path, ["event_date"])


def copy_table(df: DataFrame, path: str, partition_cols=()) -> None:
    """Write ``df`` as a new table at ``path`` (used to set up a working copy of a table)."""
    writer = df.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.NOTIFY_OUTBOX).parquet(path).select(*schemas.NOTIFY_OUTBOX.fieldNames())


def append_notifications(spark: SparkSession, outbox_path: str, notes: DataFrame) -> int:
    """Append the notifications whose ``(report, period, key)`` the outbox does not hold.

    Keys are compared exactly; a replay, retry or repeated run appends
    nothing.  The new rows are checkpointed before the append so the count
    returned is exactly what was written.  Returns the number of rows appended.
    """
    notes = notes.select(
        F.col("report").cast("string"),
        F.col("period").cast("timestamp_ntz"),
        F.col("key").cast("string"),
        F.col("text").cast("string"),
        F.col("created_at").cast("timestamp_ntz"),
    ).dropDuplicates(schemas.OUTBOX_KEY)
    if path_exists(spark, outbox_path):
        held = read_outbox(spark, outbox_path).select(*schemas.OUTBOX_KEY)
        notes = notes.join(held, schemas.OUTBOX_KEY, "left_anti")
    fresh = notes.checkpoint(eager=True)
    appended = fresh.count()
    if appended:
        fresh.write.mode("append").parquet(outbox_path)
    return appended


def deliver(spark: SparkSession, outbox_path: str, notes: DataFrame, created_at) -> int:
    """Store notifications ``(report, period, key, text)`` stamped with ``created_at``, once per key."""
    return append_notifications(spark, outbox_path, notes.withColumn("created_at", literal(created_at).cast("timestamp_ntz")))


def store_run_rows(df: DataFrame, path: str, run_column: str, run_value) -> None:
    """Store a run's rows under ``run_column = run_value``, replacing that run's earlier rows, also by none."""
    replace_partition(df.withColumn(run_column, literal(run_value)), path, run_column, run_value)
