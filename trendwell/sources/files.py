"""Line-numbered reads of text files.

``spark.read.text`` yields lines without their positions.  Positions are
recovered without sending a whole file to one task: each line's position
within its file split is fixed by a checkpoint, and each split's offset is
the number of lines in the file's earlier splits, summed from a small
per-split table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendwell.session import ensure_checkpoint_dir


FILE_COLUMNS = ("_file", "_block", "_mtime")


def with_file_columns(lines: DataFrame) -> DataFrame:
    """Add ``_file``, ``_block`` and ``_mtime`` from a file source's hidden metadata."""
    return lines.select(*lines.columns,
                        F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.col("_metadata.file_modification_time").alias("_mtime"))


def number_lines(lines: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Add ``line_no`` (from 1) to rows read by a file source.

    ``lines`` must come straight from a file source (it reads the hidden
    ``_metadata`` column) or already carry the columns of
    :func:`with_file_columns`.  Numbering restarts for every file, or --
    when ``group`` names columns such as partition values -- for every
    group, in file-name order within the group.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    if "_file" not in lines.columns:
        lines = with_file_columns(lines)
    raw = lines.withColumn("_seq", F.monotonically_increasing_id()).checkpoint()
    unit = list(group) if group else ["_file"]
    splits = raw.groupBy(*unit, "_file", "_block").agg(F.min("_seq").alias("_first"),
                                                       F.count("*").alias("_lines"))
    earlier = Window.partitionBy(*unit).orderBy("_file", "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    placed = raw.join(splits, [*unit, "_file", "_block"])
    return placed.withColumn("line_no", F.col("_seq") - F.col("_first") + F.col("_before") + 1)


def landed_lines_of(numbered: DataFrame, root: str | None = None) -> DataFrame:
    """``file_name, line_no, landed_at, payload`` from numbered text lines.

    ``file_name`` is the file's path below ``root`` when given, else its
    full path; ``landed_at`` is the file's modification time.
    """
    name = F.col("_file")
    if root:
        inside = root.split("://", 1)[-1].rstrip("/")
        inside = inside[len("file:"):] if inside.startswith("file:") else inside
        below = F.regexp_extract(name, r"\Q" + inside + r"/\E(.*)$", 1)
        name = F.when(below != "", below).otherwise(name)
    return numbered.select(name.alias("file_name"), F.col("line_no").cast("long"),
                           F.col("_mtime").alias("landed_at"), F.col("value").alias("payload"))


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw landed JSON-lines files below ``path`` as ``file_name, line_no, landed_at, payload``."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return landed_lines_of(number_lines(text), path)


def read_landed_files_stream(spark: SparkSession, path: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw landed JSON-lines files as they appear below ``path``.

    Each micro-batch holds whole files with their metadata columns; number
    them with :func:`number_lines` and shape them with :func:`landed_lines_of`.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_file_columns(reader.text(path))
