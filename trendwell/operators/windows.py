"""Windowed counts, ranking and the per-window top-k cut.

Counting is a hash aggregation keyed on (window, kind, key); Spark combines
map-side first, so a hot key costs one row per map task in the shuffle.
Ranking partitions by (window, kind).  With a cut ``k`` Spark plans a
partial and a final window-group limit, so only each task's top ``k`` per
window and kind cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendwell.functions.time import window_end, window_start
from trendwell.session import ensure_checkpoint_dir


def windowed_counts(mentions: DataFrame, seconds: int = 1, ts: str = "received_at",
                    by: Sequence[str] = ("kind", "key")) -> DataFrame:
    """Mentions per tumbling window of ``seconds`` and ``by`` columns.

    Returns ``window_start, window_end, *by, n``; windows without mentions
    give no rows.
    """
    counted = (mentions.groupBy(window_start(ts, seconds).alias("window_start"), *by)
               .agg(F.count("*").alias("n")))
    return counted.select("window_start", window_end("window_start", seconds).alias("window_end"),
                          *by, "n")


def sliding_counts(mentions: DataFrame, length: int = 60, slide: int = 1,
                   ts: str = "received_at", by: Sequence[str] = ("key",)) -> DataFrame:
    """Mentions per sliding window ``[s, s + length)`` for every ``s`` on the slide grid.

    Mentions are first counted per slide step, then each step's count is
    added to the ``length / slide`` windows that contain it.  The expansion
    therefore works on aggregated rows rather than on every mention.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    steps = length // slide
    step_counts = (mentions.groupBy(window_start(ts, slide).alias("step"), *by)
                   .agg(F.count("*").alias("n")))
    spread = (step_counts
              .select("step", *by, "n", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_o"))
              .select(F.timestamp_micros(F.unix_micros("step") - F.col("_o") * F.lit(slide * 1_000_000))
                      .alias("window_start"), *by, "n"))
    return (spread.groupBy("window_start", *by).agg(F.sum("n").alias("n"))
            .select("window_start", window_end("window_start", length).alias("window_end"), *by, "n"))


def rank_window(group: Sequence[str], n: str = "n", key: str = "key") -> Window:
    """Highest count first; ties broken by key in code-point order."""
    return Window.partitionBy(*group).orderBy(F.col(n).desc(), F.col(key).asc())


def rank_counts(counts: DataFrame, group: Sequence[str] = ("window_start", "kind"),
                k: int | None = None, n: str = "n", key: str = "key",
                rank: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` within ``group`` without ties; keep ranks up to ``k``.

    With a cut, Spark limits each group per task before the shuffle, so a
    group never holds more than ``k`` rows per task.  Without one
    (``k=None``) every row is kept and :func:`rank_all` ranks groups of any
    size without sending a whole group to one task.
    """
    if k is None:
        return rank_all(counts, group, n, key, rank)
    ranked = counts.withColumn(rank, F.row_number().over(rank_window(group, n, key)))
    return ranked.where(F.col(rank) <= k)


def rank_all(counts: DataFrame, group: Sequence[str], n: str = "n", key: str = "key",
             rank: str = "rank") -> DataFrame:
    """Rank every row within ``group`` (count descending, key ascending).

    The rows are range-partitioned and sorted on the full ranking order, so
    one large group is spread over several tasks.  Each row's position in
    its task is fixed by a checkpoint; a group's rank offset in a task is the
    number of its rows in earlier tasks, computed from a small per-task
    summary.  ``(group, key)`` must be unique, which holds for counts.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    order = [*[F.col(g) for g in group], F.col(n).desc(), F.col(key).asc()]
    # No partition count: adaptive execution may merge neighbouring ranges,
    # which keeps the order and sizes tasks to the data.
    placed = (counts.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint())
    spans = placed.groupBy("_part", *group).agg(F.min("_seq").alias("_first"),
                                                F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    ranked = placed.join(offsets.select("_part", *group, "_first", "_before"), ["_part", *group])
    ranked = ranked.withColumn(rank, (F.col("_seq") - F.col("_first") + F.col("_before") + 1).cast("int"))
    return ranked.select(*counts.columns, rank)


def top_k(ranked: DataFrame, k: int | None = 5, rank: str = "rank") -> DataFrame:
    """Rows of a ranking whose rank is at most ``k`` (all rows when ``k`` is None)."""
    return ranked if k is None else ranked.where(F.col(rank) <= k)
