"""Idempotent writes of batches into tables partitioned by ``batch_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of the table at ``path``.

    Partition overwrite is dynamic, so writing the same batch again replaces
    its rows and leaves every other batch alone.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every batch of a table written by :func:`write_batch`, with ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty batch table unless one exists."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    spark.createDataFrame([], full).write.mode("ignore").partitionBy("batch_id").parquet(path)


def publish_window_counts(spark: SparkSession, counts: DataFrame, path: str,
                          batch_id: int = 0) -> DataFrame:
    """Publish one batch of window counts and return the published table.

    The table is partitioned by batch; counts of a window that arrived in
    several batches are added on read.
    """
    write_batch(counts.select("window_start", "window_end", "kind", "key", "n"), path, batch_id)
    rows = read_batches(spark, path, counts.select("window_start", "window_end", "kind", "key", "n").schema)
    return (rows.groupBy("window_start", "window_end", "kind", "key")
            .agg(F.sum("n").cast("long").alias("n")))
