"""Readers for posts: the statuses table, as a batch or as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell import schemas


def required(col: str) -> Column:
    """``col`` unchanged, failing the job when it is null.

    A declared schema fills a missing column with nulls; checking the columns
    the data promises are never null turns a missing column into an error.
    """
    return F.when(F.col(col).isNull(),
                  F.raise_error(F.lit(f"required column {col} is null or missing"))
                  ).otherwise(F.col(col)).alias(col)


def read_statuses(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """Read the statuses table with its declared schema."""
    df = spark.read.schema(schemas.STATUSES).parquet(path)
    if check:
        missing = {*schemas.STATUSES_REQUIRED, "text", "lang"}.difference(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"required columns are missing: {', '.join(sorted(missing))}")
    if not check:
        return df
    return df.select(*[required(c) if c in schemas.STATUSES_REQUIRED else F.col(c)
                       for c in df.columns])


def split_file_path(spark: SparkSession, path: str, schema=schemas.STATUSES) -> tuple[str, str | None]:
    """Turn a path into (folder, file-name filter) for a file stream source.

    A file stream source needs a folder.  When ``path`` names a single file,
    the source watches its folder and keeps only that file name.
    """
    path = path.rstrip("/")
    base = path.rsplit("/", 1)[-1]
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == base:
        folder, name = path.rsplit("/", 1)
        return folder, name
    return path, None


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """A file stream over a Parquet folder (or a single Parquet file)."""
    folder, name = (path, file_glob) if file_glob else split_file_path(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_statuses_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Statuses as a stream of arriving files, with the declared schema."""
    df = read_stream(spark, path, schemas.STATUSES, max_files_per_trigger)
    return df.select(*[required(c) if c in schemas.STATUSES_REQUIRED else F.col(c)
                       for c in df.columns])


def as_posts(statuses: DataFrame) -> DataFrame:
    """The posts view every tracker consumes: ``post_id, ts, lang, text, user_id``.

    ``ts`` is the arrival time, which windows use.
    """
    return statuses.select(
        F.col("status_id").alias("post_id"),
        F.col("received_at").alias("ts"),
        "lang", "text", "user_id")


def load_posts(spark: SparkSession, statuses_path: str, out_path: str) -> DataFrame:
    """Read statuses with the declared schema and write the posts table.

    ``out_path`` must not exist.  Returns the table as written, read back
    with its declared schema.
    """
    as_posts(read_statuses(spark, statuses_path)).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(schemas.POSTS).parquet(out_path)
