"""The trend store: the collector's leaderboards and counters as tables.

A store is a folder of Parquet tables that any application can read:

* ``windows`` -- the complete counts of every published window, per kind and
  key (kind ``post`` counts posts).
* ``topk``    -- the ranking of every published window (top ``k``, or all rows).
* ``board``, ``changes`` -- all leaderboards and counters as ``cache,
  entry_key, entry_value`` after some batch, and what each later batch added.
* ``commits`` -- one row per finished batch: how far windows are published,
  and which ``board`` to start from.
* ``arrivals`` -- the counts of each batch, from which all others follow.
* ``base``    -- optional earlier board entries the store starts from.
* ``dictionary`` -- the emoji dictionary, loaded once per store.

A window is held back while posts of its second may still arrive: it is
published once a post of a later second is there, or the input has ended
(:meth:`TrendStore.finish`).  A post that comes later still replaces its window
everywhere.  So each window is on disk once, complete, and never counts twice.

Everything a batch writes follows from the arrivals up to it, and it replaces
only its own partitions and windows.  A retried batch therefore changes nothing.
Tables of windows are partitioned by ``period`` of time and then by batch, and a
batch opens only the periods that it has posts for, so its cost does not
grow with the age of the store.  Batches must be applied in order.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwell import schemas
from trendwell.operators import accumulate as acc
from trendwell.operators.filters import filter_language
from trendwell.operators.mentions import KINDS, all_entity_mentions
from trendwell.operators.windows import rank_counts, windowed_counts
from trendwell.plans.trends import compat_mentions
from trendwell.sinks.snapshots import SnapshotTarget, write_snapshot_set
from trendwell.sources.catalog import EmojiDictionary, emoji_dictionary, load_emoji_dictionary

PARTS = [T.StructField("period", T.LongType()), T.StructField("batch_id", T.LongType())]
COUNTS = T.StructType(schemas.WINDOW_COUNTS.fields + PARTS)
TOPK = T.StructType([*schemas.WINDOW_COUNTS.fields, T.StructField("rank", T.IntegerType()), *PARTS])
#: Times are seconds since 1970.  Windows from ``open_from`` on are not published yet.
COMMITS = T.StructType([T.StructField(x, T.LongType()) for x in (
    "newest", "open_from", "first_window", "last_window", "snapshot", "batch_id")])
BOARD = T.StructType(schemas.STORE.fields + [T.StructField("batch_id", T.LongType())])
#: Seconds of windows in one partition.
PERIOD = 600
#: All leaderboards are written anew after so many batches.
BATCHES_PER_BOARD = 20


@dataclass(frozen=True)
class Progress:
    """What the last finished batch left behind; times in seconds since 1970."""

    newest: int | None = None
    open_from: int | None = None
    first_window: int | None = None
    last_window: int | None = None
    snapshot: int | None = None
    batch_id: int | None = None


class TrendStore:
    """Collector state in a folder of tables; see the module docstring.

    ``compat`` applies the legacy literal rules: posts without emoji or hosts rank as an empty
    key, and in each window a tracker's counter grows by the board value of the key ranked last.
    """

    def __init__(self, spark: SparkSession, path: str, k: int | None = 5,
                 kinds: Sequence[str] = KINDS, seconds: int = 1, compat: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.k = k
        self.kinds = [x for x in KINDS if x in kinds]
        self.seconds = seconds
        self.compat = compat

    # -- layout ------------------------------------------------------------
    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self, base: DataFrame | None = None) -> "TrendStore":
        """Create the tables if they do not exist yet; an existing store is kept.

        ``base`` (``cache, entry_key, entry_value``) seeds the store once;
        repeated rows of one entry are copies and count once.
        """
        spark = self.spark
        for name, schema in (("windows", COUNTS), ("topk", TOPK), ("commits", COMMITS), ("board", BOARD), ("changes", BOARD)):
            parts = [x for x in ("period", "batch_id") if x in schema.names]
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(self.table(name))
        seed = (base.select("cache", "entry_key", F.col("entry_value").cast("long"))
                .dropDuplicates(["cache", "entry_key"])
                if base is not None else spark.createDataFrame([], schemas.STORE))
        seed.write.mode("ignore").parquet(self.table("base"))
        return self

    def dictionary(self, catalog: DataFrame | None) -> EmojiDictionary | None:
        """The store's emoji dictionary: built from ``catalog`` once, then reused."""
        if "emoji" not in self.kinds:
            return None
        if catalog is not None:
            emoji_dictionary(catalog, self.compat).write.mode("ignore").parquet(self.table("dictionary"))
        frame = self.spark.read.schema(schemas.EMOJI_DICTIONARY).parquet(self.table("dictionary"))
        return load_emoji_dictionary(catalog, self.compat, frame=frame)

    def _read(self, name: str, schema: T.StructType, periods: Sequence[int] | None = None) -> DataFrame:
        """Table ``name``, or only its partitions of ``periods``."""
        rows = self.spark.read.schema(schema).parquet(self.table(name))
        return rows if periods is None else rows.where(F.col("period").isin(list(periods)))

    def _write(self, df: DataFrame, name: str, batch_id: int | None = None) -> None:
        """Replace the partitions of table ``name`` that ``df`` has rows for; all others stay."""
        if batch_id is not None:
            df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*[x for x in ("period", "batch_id") if x in df.columns]).parquet(self.table(name)))

    # -- writing -----------------------------------------------------------
    def apply(self, statuses: DataFrame, batch_id: int, dictionary: EmojiDictionary | None,
              snapshots: SnapshotTarget | None = None) -> None:
        """Add one batch of statuses (any language; English posts are kept) and publish the windows it completes.

        Applying the same batch again writes the same rows again.
        """
        # What is published at the end of the input comes between two batches.
        step = 2 * batch_id
        if self.compat:
            mentions = compat_mentions(statuses, dictionary, self.kinds, with_post=True)
        else:
            mentions = all_entity_mentions(filter_language(statuses), dictionary, self.kinds, with_post=True)
        second = F.unix_seconds("window_start")
        counts = windowed_counts(mentions, self.seconds).withColumn("period", second - F.pmod(second, F.lit(PERIOD)))
        # What the batch has is observed while writing, without a second job.
        seen = Observation(f"seen-{step}-{uuid.uuid4().hex}")
        counts = counts.observe(seen, F.min(second).alias("lo"), F.max(second).alias("hi"), F.collect_set("period").alias("periods"))
        self._write(counts, "arrivals", step)
        self._publish(step, seen.get["lo"], seen.get["hi"], list(seen.get["periods"] or []), snapshots)

    def finish(self, snapshots: SnapshotTarget | None = None) -> None:
        """The input has ended: publish the window that was held back.  Posts may still follow, as late ones."""
        past = self._progress()
        if past.batch_id is not None and past.batch_id % 2 == 0:
            self._publish(past.batch_id + 1, None, None, [], snapshots, ended=True)

    def _progress(self, before: int | None = None) -> Progress:
        rows = self._read("commits", COMMITS)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        last = rows.orderBy(F.desc("batch_id")).first()
        return Progress(**last.asDict()) if last else Progress()

    def _publish(self, step: int, lo: int | None, hi: int | None, periods: list[int],
                 snapshots: SnapshotTarget | None, ended: bool = False) -> None:
        past = self._progress(before=step)
        newest = max((x for x in (hi, past.newest) if x is not None), default=None)
        first, last, changes = past.first_window, past.last_window, []
        open_from = past.open_from
        if newest is not None:
            open_from = max(newest + self.seconds * ended, past.open_from or newest)
            late = past.open_from is not None and lo is not None and lo < past.open_from
            if past.open_from is not None and past.open_from <= past.newest:
                periods = sorted({*periods, past.open_from - past.open_from % PERIOD})
            second = F.unix_seconds("window_start")
            arrived = self._read("arrivals", COUNTS, periods).where((F.col("batch_id") <= step) & (second < open_from))
            again = None
            if late:
                again = (arrived.where((F.col("batch_id") == step) & (second < past.open_from))
                         .select("window_start").distinct())
                arrived = arrived.where(second >= past.open_from).unionByName(
                    arrived.where(second < past.open_from).join(again, "window_start", "left_semi").select(arrived.columns))
            elif past.open_from is not None:
                arrived = arrived.where(second >= past.open_from)
            seen = Observation(f"published-{step}-{uuid.uuid4().hex}")
            complete = self._summed(arrived).observe(seen, F.min(second).alias("lo"), F.max(second).alias("hi"))
            self._write(complete, "windows", step)
            if seen.get["lo"] is not None:
                first = min(seen.get["lo"], first if first is not None else seen.get["lo"])
                last = max(seen.get["hi"], last if last is not None else seen.get["hi"])
                mine = self._read("windows", COUNTS, periods).where(F.col("batch_id") == step).drop("batch_id")
                self._write(self._ranked(mine), "topk", step)
                if snapshots:
                    write_snapshot_set(rank_counts(mine.where("kind <> 'post'").drop("period")), snapshots, step)
                if late:
                    self._withdraw("windows", COUNTS, again, periods, step)
                    self._withdraw("topk", TOPK, again, periods, step)
                changes = self._changes(step, past, periods, again)
        observed = self._observed(first, last) - self._observed(past.first_window, past.last_window)
        entries = self.spark.range(1).select(F.lit(acc.TOTAL_CACHE).alias("cache"), F.lit("TI").alias("entry_key"),
                                             F.lit(observed).cast("long").alias("entry_value"))
        for change in changes:
            entries = entries.unionByName(change)
        entries = entries.groupBy("cache", "entry_key").agg(F.sum("entry_value").cast("long").alias("entry_value"))
        self._write(entries.where("entry_value <> 0 or entry_key = 'TI'"), "changes", step)
        snapshot = past.snapshot
        if step // 2 % BATCHES_PER_BOARD == BATCHES_PER_BOARD - 1 and not ended:
            self._write(self._board_at(Progress(snapshot=snapshot, batch_id=step)), "board", step)
            snapshot = step
        commit = self.spark.createDataFrame([(newest, open_from, first, last, snapshot, step)], COMMITS)
        self._write(commit, "commits")

    def _observed(self, first: int | None, last: int | None) -> int:
        return last - first + self.seconds if first is not None else 0

    @staticmethod
    def _summed(arrived: DataFrame) -> DataFrame:
        return (arrived.groupBy("period", "window_start", "window_end", "kind", "key")
                .agg(F.sum("n").cast("long").alias("n")))

    def _ranked(self, counts: DataFrame) -> DataFrame:
        return rank_counts(counts.where("kind <> 'post'"), k=self.k)

    def _withdraw(self, name: str, schema: T.StructType, windows: DataFrame, periods: list[int], step: int) -> None:
        """Take ``windows`` out of the partitions that earlier batches wrote."""
        earlier = self._read(name, schema, periods).where(F.col("batch_id") < step)
        parts = ["period", "batch_id"]
        touched = earlier.join(windows, "window_start", "left_semi").select(*parts).distinct().collect()
        if not touched:
            return
        of = self.spark.createDataFrame(touched, T.StructType(PARTS))
        # A table cannot be read while it is written, so what stays is written elsewhere first.
        staged = self.table(f"staged/{name}-{step}-{uuid.uuid4().hex}")
        (earlier.join(F.broadcast(of), parts, "left_semi").join(windows, "window_start", "left_anti")
         .select(schema.names).write.parquet(staged))
        left = self.spark.read.schema(schema).parquet(staged)
        self._write(left, name)
        still = {tuple(r) for r in left.select(*parts).distinct().collect()}
        nothing = self.spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in parts]))
        for period, batch in {tuple(r) for r in touched} - still:
            nothing.write.mode("overwrite").parquet(f"{self.table(name)}/period={period}/batch_id={batch}")

    def _changes(self, step: int, past: Progress, periods: list[int], again: DataFrame | None) -> list[DataFrame]:
        """What the published windows add to the board, less what replaced windows had added: ``cache, entry_key, entry_value``."""
        total = F.lit(acc.TOTAL_CACHE).alias("cache")
        volume = self._read("windows", COUNTS, periods).where((F.col("batch_id") == step) & (F.col("kind") == "post"))
        top = self._read("topk", TOPK, periods).where(F.col("batch_id") == step)
        moves = [(volume, top, F.lit(1))]
        if again is not None:
            # As the arrivals before this batch had it, whatever an earlier try of this batch has withdrawn.
            before = self._summed(self._read("arrivals", COUNTS, periods).where(
                (F.col("batch_id") < step) & (F.unix_seconds("window_start") < past.open_from)).join(again, "window_start", "left_semi"))
            moves.append((before.where("kind = 'post'"), self._ranked(before), F.lit(-1)))
        metric = acc.metric_of("kind").alias("entry_key")
        entries = []
        for posts, kept, sign in moves:
            kept = kept.where(F.col("key") != "")
            value = (sign * F.col("n")).cast("long").alias("entry_value")
            entries += [posts.select(total, F.lit("TW").alias("entry_key"), value),
                        kept.select(acc.cache_of("kind").alias("cache"), F.col("key").alias("entry_key"), value)]
            if not self.compat:
                entries.append(kept.select(total, metric, value))
        if self.compat:
            entries += self._literal_counters(past, volume, top, late=again is not None)
        return entries

    def _literal_counters(self, past: Progress, volume: DataFrame, top: DataFrame, late: bool) -> list[DataFrame]:
        """What the trackers' counters grow by under the legacy assignment, where each window adds a board value.

        New windows start from the board so far.  A replaced window changes the board values of all later ones, so
        then the whole series is added up anew, and the counters so far are taken off.
        """
        total = F.lit(acc.TOTAL_CACHE).alias("cache")
        board = self._board_at(past)
        as_entries = lambda increments, value: increments.select(total, F.col("metric").alias("entry_key"), value.cast("long").alias("entry_value"))
        if late:
            trackers = [acc.METRICS[k] for k in self.kinds]
            so_far = board.where((F.col("cache") == acc.TOTAL_CACHE) & F.col("entry_key").isin(trackers))
            series = acc.counter_increments_compat(self.top_k(), self.volume(), self.kinds)
            return [as_entries(series, F.col("value")), so_far.select("cache", "entry_key", (-F.col("entry_value")).alias("entry_value"))]
        kinds = F.create_map(*[F.lit(x) for k in self.kinds for x in (acc.CACHES[k], k)])
        columns = ["window_start", "kind", "key", "n", "rank"]
        start = F.timestamp_seconds(F.lit(past.last_window or 0))
        earlier = (board.where(F.col("cache") != acc.TOTAL_CACHE)
                   .select(start.alias("window_start"), kinds[F.col("cache")].alias("kind"), F.col("entry_key").alias("key"),
                           F.col("entry_value").alias("n"), F.lit(0).alias("rank"))
                   .join(top.select("kind", "key").distinct(), ["kind", "key"], "left_semi").select(columns))
        return [as_entries(acc.counter_increments_compat(top.select(columns).unionByName(earlier), volume, self.kinds), F.col("value"))]

    # -- reading -----------------------------------------------------------
    def _board_at(self, progress: Progress) -> DataFrame:
        """The board as batch ``progress.batch_id`` left it; None: as the store began."""
        if progress.snapshot is None:
            counters = self.spark.range(1).select(
                F.lit(acc.TOTAL_CACHE).alias("cache"), F.explode(F.array(*map(F.lit, acc.metric_names(self.kinds)))).alias("entry_key"),
                F.lit(0).cast("long").alias("entry_value"))
            start = self.base().unionByName(counters)
        else:
            start = self._read("board", BOARD).where(F.col("batch_id") == progress.snapshot).drop("batch_id")
        newer = self._read("changes", BOARD).where(
            (F.col("batch_id") > (-1 if progress.snapshot is None else progress.snapshot))
            & (F.col("batch_id") <= (-1 if progress.batch_id is None else progress.batch_id))).drop("batch_id")
        return (start.unionByName(newer).groupBy("cache", "entry_key").agg(F.sum("entry_value").cast("long").alias("entry_value"))
                .where((F.col("entry_value") != 0) | (F.col("cache") == acc.TOTAL_CACHE)))

    def window_counts(self) -> DataFrame:
        """Counts of every published window per kind and key."""
        return self._read("windows", COUNTS).where("kind <> 'post'").select(*schemas.WINDOW_COUNTS.names)

    def volume(self) -> DataFrame:
        """Posts of every published window: ``window_start, window_end, n``."""
        return self._read("windows", COUNTS).where("kind = 'post'").select("window_start", "window_end", "n")

    def top_k(self) -> DataFrame:
        """The kept rows of every published window and kind."""
        return self._read("topk", TOPK).select("window_start", "window_end", "kind", "key", "n", "rank")

    def leaderboard(self) -> DataFrame:
        return acc.leaderboard(self.top_k())

    def totals(self) -> DataFrame:
        """The counters as ``metric, value``."""
        return self.board().where(F.col("cache") == acc.TOTAL_CACHE).select(F.col("entry_key").alias("metric"), F.col("entry_value").alias("value"))

    def base(self) -> DataFrame:
        return self._read("base", schemas.STORE)

    def board(self) -> DataFrame:
        """The store as another application reads it: ``cache, entry_key, entry_value``.

        Leaderboards per kind and the ``Total`` counters over all published
        windows, with the base entries the store started from.
        """
        return self._board_at(self._progress())


def store_top_n(board: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading entries of each leaderboard cache (``Total`` excluded)."""
    entries = board.where(F.col("cache") != acc.TOTAL_CACHE)
    return acc.leaderboard_top_n(entries, n, group="cache", key="entry_key", value="entry_value")


def collect_batch(store: TrendStore, statuses: DataFrame, dictionary: EmojiDictionary | None) -> DataFrame:
    """Run the collector over ``statuses`` as one batch, the whole input, and return the store's board."""
    store.apply(statuses, 0, dictionary)
    store.finish()
    return store.board()


__all__ = ["Progress", "TrendStore", "collect_batch", "store_top_n"]
