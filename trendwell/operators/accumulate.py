"""Accumulation: post volume, observed time, leaderboards and the counters.

The collector keeps five leaderboards (one per entity kind) and seven global
counters: ``TW`` (posts), ``TI`` (observed seconds) and one per tracker.
Everything here works on already-aggregated rows (per-window counts), whose
size grows with the time span and the number of distinct keys, not with the
number of posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendwell.functions.time import window_end, window_start
from trendwell.operators.mentions import KINDS
from trendwell.operators.windows import rank_counts

# Counter name per tracker kind, and the leaderboard (cache) name per kind.
METRICS = {"hashtag": "HTAG", "emoji": "EMOJI", "url": "URL", "domain": "DOMAIN", "photo": "PHOTO"}
CACHES = {"hashtag": "hashTag", "emoji": "emojiTop", "url": "URLTop", "domain": "DomainTop",
          "photo": "PhotoTag"}
TOTAL_CACHE = "Total"


def metric_names(kinds: Sequence[str] = KINDS) -> list[str]:
    return ["TW", "TI"] + [METRICS[k] for k in KINDS if k in kinds]


def _map_column(mapping: dict[str, str], col: str):
    expr = None
    for k, v in mapping.items():
        expr = F.when(F.col(col) == k, v) if expr is None else expr.when(F.col(col) == k, v)
    return expr


def metric_of(kind_col: str = "kind"):
    return _map_column(METRICS, kind_col)


def cache_of(kind_col: str = "kind"):
    return _map_column(CACHES, kind_col)


def post_volume(english: DataFrame, seconds: int = 1, ts: str = "received_at") -> DataFrame:
    """Posts per tumbling window: ``window_start, window_end, n``."""
    counted = english.groupBy(window_start(ts, seconds).alias("window_start")).agg(
        F.count("*").alias("n"))
    return counted.select("window_start", window_end("window_start", seconds).alias("window_end"), "n")


def observed_time(volume: DataFrame, seconds: int = 1) -> DataFrame:
    """One row: ``first_window, last_window, seconds`` spanned, empty windows included.

    No row when ``volume`` is empty.
    """
    span = volume.agg(F.min("window_start").alias("first_window"),
                      F.max("window_start").alias("last_window"))
    return (span.where(F.col("first_window").isNotNull())
            .select("first_window", "last_window",
                    ((F.unix_micros("last_window") - F.unix_micros("first_window"))
                     / F.lit(1_000_000) + F.lit(seconds)).cast("long").alias("seconds")))


def window_series(volume: DataFrame, seconds: int = 1, chunk: int = 3600) -> DataFrame:
    """Every window start from the first through the last window of ``volume``.

    The series is generated in chunks of ``chunk`` seconds that are spread
    over tasks before expanding, so a long span is not built by one task.
    """
    step = seconds
    span = volume.agg(F.unix_seconds(F.min("window_start")).alias("lo"),
                      F.unix_seconds(F.max("window_start")).alias("hi")).where(F.col("lo").isNotNull())
    chunks = span.select("lo", "hi", F.explode(F.sequence(
        F.floor(F.col("lo") / chunk), F.floor(F.col("hi") / chunk))).alias("c"))
    chunks = chunks.repartition("c")
    starts = chunks.select(F.explode(F.sequence(
        F.greatest(F.col("lo"), F.col("c") * chunk + F.pmod(F.col("lo") - F.col("c") * chunk, F.lit(step))),
        F.least(F.col("hi"), F.col("c") * chunk + chunk - 1),
        F.lit(step))).alias("s"))
    return starts.select(F.timestamp_seconds("s").alias("window_start"))


def zero_filled_volume(volume: DataFrame, seconds: int = 1) -> DataFrame:
    """``volume`` with a zero row for every empty window between the first and last."""
    series = window_series(volume, seconds)
    filled = series.join(volume.select("window_start", "n"), "window_start", "left")
    return filled.select("window_start", window_end("window_start", seconds).alias("window_end"),
                         F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def leaderboard(top: DataFrame) -> DataFrame:
    """Sum of each key's kept counts over all windows: ``kind, key, n``.

    Empty keys never reach a leaderboard.
    """
    return (top.where(F.col("key") != "")
            .groupBy("kind", "key").agg(F.sum("n").cast("long").alias("n")))


def leaderboard_exact(mentions: DataFrame) -> DataFrame:
    """Exact mention counts per kind and key: ``kind, key, n``."""
    return mentions.groupBy("kind", "key").agg(F.count("*").alias("n"))


def leaderboard_top_n(board: DataFrame, n: int = 10, group: str = "kind", key: str = "key",
                      value: str = "n") -> DataFrame:
    """The ``n`` leading keys per leaderboard, ranked 1, 2, ... without ties."""
    ranked = rank_counts(board, group=(group,), k=n, n=value, key=key)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), key, value)


def totals(volume: DataFrame, top: DataFrame, kinds: Sequence[str] = KINDS, seconds: int = 1) -> DataFrame:
    """The counters as ``metric, value``: TW, TI and one per selected tracker.

    Tracker counters are the sums of their leaderboards.  Every metric has a
    row, 0 when there is nothing to count.  Volume and top-k rows are unioned
    and reduced by one aggregate; no join is needed.
    """
    kinds = [k for k in KINDS if k in kinds]
    v = volume.select(F.lit("post").alias("kind"), "window_start", F.col("n").cast("long").alias("n"))
    t = (top.where(F.col("key") != "")
         .select("kind", F.lit(None).cast("timestamp").alias("window_start"),
                 F.col("n").cast("long").alias("n")))
    post = F.col("kind") == "post"
    agg = v.unionByName(t).agg(
        F.sum(F.when(post, F.col("n"))).alias("TW"),
        F.min(F.when(post, F.col("window_start"))).alias("_first"),
        F.max(F.when(post, F.col("window_start"))).alias("_last"),
        *[F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(METRICS[k]) for k in kinds])
    ti = ((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000) + F.lit(seconds)).cast("long")
    names = metric_names(kinds)
    values = agg.select(F.coalesce("TW", F.lit(0)).cast("long").alias("TW"),
                        F.coalesce(ti, F.lit(0)).cast("long").alias("TI"),
                        *[F.coalesce(METRICS[k], F.lit(0)).cast("long").alias(METRICS[k]) for k in kinds])
    pairs = ", ".join(f"'{m}', `{m}`" for m in names)
    return values.select(F.expr(f"stack({len(names)}, {pairs}) AS (metric, value)"))


def running_counts(top: DataFrame) -> DataFrame:
    """Each kept row with ``running_n``: its key's leaderboard value after that window.

    A key kept in every window has one row per window; the two-level
    running sum keeps such a key's history from landing in one task.
    """
    return running_sum(top, ["kind", "key"], "window_start", "n", "running_n").select(
        *top.columns, "running_n")


def counter_increments(top: DataFrame) -> DataFrame:
    """What each window adds to each tracker counter: ``window_start, metric, value``."""
    return (top.where(F.col("key") != "")
            .groupBy("window_start", metric_of("kind").alias("metric"))
            .agg(F.sum("n").cast("long").alias("value")))


def counter_increments_compat(top: DataFrame, volume: DataFrame,
                              kinds: Sequence[str] = KINDS) -> DataFrame:
    """Per-window counter additions under the legacy literal assignment.

    In every window holding a post, each tracker adds the running value of
    the key it ranked last among its kept rows, or 0 when that key is empty
    or the tracker kept nothing.  ``top`` may contain empty keys.
    """
    kinds = [k for k in KINDS if k in kinds]
    summed = running_sum(top.withColumn("_kept", F.when(F.col("key") != "", F.col("n")).otherwise(0)),
                         ["kind", "key"], "window_start", "_kept", "_running")
    running = summed.withColumn("running", F.when(F.col("key") != "", F.col("_running"))
                                .otherwise(F.lit(0)))
    last = running.groupBy("window_start", "kind").agg(
        F.max_by("running", "rank").cast("long").alias("value"))
    grid = volume.select("window_start", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))
    joined = grid.join(last, ["window_start", "kind"], "left")
    return joined.select("window_start", metric_of("kind").alias("metric"),
                         F.coalesce("value", F.lit(0)).cast("long").alias("value"))


def totals_from_increments(volume: DataFrame, increments: DataFrame,
                           kinds: Sequence[str] = KINDS) -> DataFrame:
    """TW and TI from ``volume``, tracker counters as sums of ``increments``."""
    kinds = [k for k in KINDS if k in kinds]
    inc_as_top = increments.select(
        _map_column({v: k for k, v in METRICS.items()}, "metric").alias("kind"),
        F.lit("x").alias("key"), F.col("value").alias("n"))
    return totals(volume, inc_as_top, kinds)


def running_sum(df: DataFrame, group: Sequence[str], order: str, value: str, out: str,
                bucket_seconds: int = 3600) -> DataFrame:
    """Cumulative sum of ``value`` per ``group`` in ``order`` (a timestamp).

    A two-level scan: sums run within time buckets in parallel, then each
    bucket adds the total of the buckets before it.  No task has to hold a
    whole group's series.
    """
    bucket = F.floor(F.unix_seconds(order) / bucket_seconds)
    b = df.withColumn("_bucket", bucket)
    inner = (Window.partitionBy(*group, "_bucket").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = b.withColumn("_within", F.sum(value).over(inner))
    per_bucket = b.groupBy(*group, "_bucket").agg(F.sum(value).alias("_bt"))
    before = (Window.partitionBy(*group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_bt").over(before), F.lit(0)))
    return (within.join(offsets.select(*group, "_bucket", "_offset"), [*group, "_bucket"])
            .withColumn(out, (F.col("_within") + F.col("_offset")).cast("long"))
            .drop("_bucket", "_within", "_offset"))


def running_totals(volume: DataFrame, top: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """The counters after each window holding a post: ``window_start, metric, value``.

    TW adds the window's posts, TI adds one for every second since the first
    window (empty seconds included) and each tracker adds its kept counts.
    """
    kinds = [k for k in KINDS if k in kinds]
    series = zero_filled_volume(volume)
    inc = (top.where(F.col("key") != "")
           .groupBy("window_start", metric_of("kind").alias("metric"))
           .agg(F.sum("n").cast("long").alias("inc")))
    metrics = metric_names(kinds)
    grid = series.select("window_start", F.col("n").alias("posts"),
                         F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
    grid = grid.join(inc, ["window_start", "metric"], "left").select(
        "window_start", "metric", "posts",
        F.when(F.col("metric") == "TW", F.col("posts"))
        .when(F.col("metric") == "TI", F.lit(1))
        .otherwise(F.coalesce("inc", F.lit(0))).cast("long").alias("inc"))
    summed = running_sum(grid, ["metric"], "window_start", "inc", "value")
    return summed.where(F.col("posts") > 0).select("window_start", "metric", "value")
