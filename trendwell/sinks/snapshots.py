"""Per-window text snapshots of full rankings.

Each kind and window is written as its own text output, one line per
ranked key in rank order, formatted ``(n,key)`` as the legacy collector
saved them.  Outputs live under ``kind=<kind>/window=<epoch ms>/``, so a
rewrite of one window replaces just that output (partition overwrite is
dynamic).

Outputs are dealt evenly over tasks, however many lines each has, and sorted
within each task.  A window's output is written by one task or, when it is
large, by several consecutive tasks, each adding a part file; part files are
named in task order, so reading an output's files in name order gives its
lines in rank order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from trendwell.sinks.tables import read_batches, write_batch
from trendwell.sources.files import number_lines

#: Text outputs that one task writes.
OUTPUTS_PER_TASK = 200
#: Lines of one output that one task writes; the next task writes the next ones.
LINES_PER_PART = 1_000_000

LINE = r"(?s)\A\(([0-9]+),(.*)\)\z"

LINES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("target", T.StringType()),
])


def snapshot_lines(ranked: DataFrame, *more: Column) -> DataFrame:
    """``kind, window_start, rank, line`` and ``more`` for every ranked row."""
    return ranked.select("kind", "window_start", F.col("rank").cast("int").alias("rank"),
                         F.format_string("(%d,%s)", F.col("n"), F.col("key")).alias("line"), *more)


def write_snapshots(ranked: DataFrame, path: str) -> None:
    """Write one text output per kind and window, lines in rank order."""
    write_lines(snapshot_lines(ranked), path)


def write_lines(lines: DataFrame, path: str, replace: bool = False, by_target: bool = False) -> None:
    """Write ``kind, window_start, rank, line`` rows as one text output per kind and window, or per ``target``.

    Creating files costs more than their few lines, so each task gets the same
    number of outputs; ``lines`` should be a stored table, as it is read twice.
    ``path`` must be new, unless ``replace`` lets the outputs replace earlier ones.
    """
    parts = ["target"] if by_target else ["kind", "window"]
    lines = lines.withColumn("window", F.unix_millis("window_start"))
    piece = F.floor((F.col("rank") - 1) / LINES_PER_PART).cast("int")
    outputs, last_piece = lines.groupBy(*parts).agg(F.max(piece).alias("piece")).agg(F.count("*"), F.max("piece")).first()
    tasks = -(-outputs // OUTPUTS_PER_TASK) or 1
    task = F.pmod(F.xxhash64(*parts), F.lit(tasks)).cast("int") + piece
    writer = (lines.repartitionById(tasks + (last_piece or 0), task)
              .sortWithinPartitions(*parts, "rank").select("line", *parts).write.partitionBy(*parts))
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.text(path)


@dataclass(frozen=True)
class SnapshotTarget:
    """Where a running collector saves full rankings.

    Without ``prefixes``, every kind is saved as ``<path>/text/kind=<kind>/window=<epoch ms>``.  With it, only the kinds
    it names are, each window as an output of its own name: the kind's prefix, the window's end in epoch
    milliseconds, and ``suffix``.  Outputs stand below ``<path>/text/target=<name>``, where Spark writes ``/`` as ``%2F``.
    """

    path: str
    prefixes: Mapping[str, str] | None = None
    suffix: str = ".stream"


def write_snapshot_set(ranked: DataFrame, to: SnapshotTarget, batch_id: int) -> None:
    """Write the text outputs of the windows in ``ranked`` and record their lines.

    The lines are also kept as partition ``batch_id`` of the table ``<path>/lines``, with their ``target``; keys with line
    breaks stay whole there.  If a later batch ranks a window again, it replaces the text output, and the lines of the latest count.
    """
    if to.prefixes is None:
        lines = snapshot_lines(ranked).withColumn("target", F.lit(None).cast("string"))
    else:
        prefix = F.create_map(*[F.lit(x) for pair in to.prefixes.items() for x in pair])
        name = F.concat(prefix[F.col("kind")], F.unix_millis("window_end").cast("string"), F.lit(to.suffix))
        ranked = ranked.where(F.col("kind").isin(list(to.prefixes)))
        lines = snapshot_lines(ranked, name.alias("target"))
    write_batch(lines, f"{to.path}/lines", batch_id)
    recorded = read_batches(ranked.sparkSession, f"{to.path}/lines", LINES).where(F.col("batch_id") == batch_id)
    write_lines(recorded, f"{to.path}/text", replace=True, by_target=to.prefixes is not None)


def read_snapshot_lines(spark: SparkSession, path: str) -> DataFrame:
    """The current lines of a snapshot set: ``kind, window_start, rank, line, target``."""
    rows = read_batches(spark, f"{path}/lines", LINES)
    latest = rows.groupBy("kind", "window_start").agg(F.max("batch_id").alias("batch_id"))
    return (rows.join(latest, ["kind", "window_start", "batch_id"], "left_semi")
            .select("kind", "window_start", "rank", "line", "target"))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read every output back: ``kind, window_start, rank, line, key, n, well_formed``.

    ``rank`` is the line's position within its output: its position within
    its file split (splits are read in order), plus the lines of the
    output's earlier files and splits, summed from a small per-split table.
    """
    raw = spark.read.schema("value string, kind string, window long").text(path)
    placed = number_lines(raw, group=("kind", "window"))
    parsed = placed.select(
        "kind", F.timestamp_millis("window").alias("window_start"),
        F.col("line_no").cast("int").alias("rank"),
        F.col("value").alias("line"),
        F.col("value").rlike(LINE).alias("well_formed"),
        F.regexp_extract("value", LINE, 2).alias("key"),
        F.regexp_extract("value", LINE, 1).try_cast("long").alias("n"))
    return parsed


def roundtrip_counts(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Counts read back from snapshots: ``kind, window_start, rank, key, n``.

    ``lines`` are the lines as written.  A key with a line break splits its line
    in the text, perhaps into lines that look right, so its output is left out whole.
    """
    bad = lines.where(F.col("line").rlike(r"[\r\n]")).select("kind", "window_start").distinct()
    good = snapshots.join(bad, ["kind", "window_start"], "left_anti")
    return good.select("kind", "window_start", "rank", "key", "n")
