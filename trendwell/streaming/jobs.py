"""Stream jobs run over the given tables, replayed as arriving files.

Each function appends a table to a landing folder in two waves and runs the
library's stream job after each wave on one checkpoint -- so the job is
stopped and resumed once -- then returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendwell.streaming.replay import replay_landed_lines, replay_statuses
from trendwell import schemas
from trendwell.plans.jobs import table
from trendwell.plans.store import TrendStore
from trendwell.session import new_run_dir, prepare
from trendwell.sinks.snapshots import SnapshotTarget, read_snapshot_lines
from trendwell.sources.catalog import load_emoji_dictionary, read_emoji_catalog
from trendwell.sources.landed import read_landed_stream
from trendwell.sources.statuses import read_statuses_stream
from trendwell.streaming import event_time, rows
from trendwell.streaming.collector import run, start_collector

#: Output names of saved rankings, as the legacy collector began them.
TARGETS = {"hashtag": "tw/hashtag-", "url": "tw/urltag-", "domain": "tw/domaintag-"}


def _collector(spark: SparkSession, tables: str, base: bool = False,
               snapshots: SnapshotTarget | None = None, **settings) -> TrendStore:
    prepare(spark)
    store = TrendStore(spark, new_run_dir(spark, "store"), **settings)
    base_df = (spark.read.schema(schemas.BOARD_ENTRIES).parquet(table(tables, "board_entries"))
               if base else None)
    store.create(base_df)
    dictionary = store.dictionary(read_emoji_catalog(spark, table(tables, "emoji_catalog")))
    checkpoint = new_run_dir(spark, "checkpoint")

    def run_wave(landing: str, files_per_batch: int) -> None:
        stream = read_statuses_stream(spark, landing, max_files_per_trigger=files_per_batch)
        run(start_collector(stream, store, dictionary, checkpoint, snapshots=snapshots))

    replay_statuses(spark, tables, run_wave)
    store.finish(snapshots)
    return store


def collect_trends_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The collector over a stream: its leaderboards and counters at the end."""
    return _collector(spark, tables).board()


def collect_trends_stream_compat(spark: SparkSession, tables: str) -> DataFrame:
    """The collector over a stream under the legacy literal rules."""
    return _collector(spark, tables, compat=True).board()


def collect_trends_with_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """The collector without the host tracker, saving the rankings of two trackers; returns the lines saved.

    A tracker that is off saves nothing, whatever its setting.
    """
    kinds = ("hashtag", "emoji", "url", "photo")
    to = SnapshotTarget(new_run_dir(spark, "snapshots"), {k: x for k, x in TARGETS.items() if k in kinds})
    _collector(spark, tables, snapshots=to, kinds=kinds)
    return read_snapshot_lines(spark, to.path).select("target", "rank", "line")


def stream_trends(spark: SparkSession, tables: str) -> DataFrame:
    """The top five of every kind and second, published as each second is complete."""
    return _collector(spark, tables).top_k()


def stream_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """The leaderboards that the stream keeps."""
    return _collector(spark, tables).leaderboard()


def stream_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The seven counters that the stream keeps."""
    return _collector(spark, tables).totals()


def stream_post_volume(spark: SparkSession, tables: str) -> DataFrame:
    """English posts per second, published as each second is complete."""
    return _collector(spark, tables).volume()


def stream_publish_counts(spark: SparkSession, tables: str) -> DataFrame:
    """All counts per second, published as each second is complete."""
    return _collector(spark, tables).window_counts()


def stream_merge_board_store(spark: SparkSession, tables: str) -> DataFrame:
    """The collector over a stream, on top of an earlier store."""
    return _collector(spark, tables, base=True).board()


def stream_window_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """The full ranking of every kind and second, saved as text as each second is complete."""
    to = SnapshotTarget(new_run_dir(spark, "snapshots"))
    _collector(spark, tables, snapshots=to)
    return read_snapshot_lines(spark, to.path).drop("target")


def stream_emoji_annotation(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    dictionary = load_emoji_dictionary(read_emoji_catalog(spark, table(tables, "emoji_catalog")))
    out, checkpoint = new_run_dir(spark, "annotated"), new_run_dir(spark, "checkpoint")

    def run_wave(landing: str, files_per_batch: int) -> None:
        stream = read_statuses_stream(spark, landing, max_files_per_trigger=files_per_batch)
        run(rows.start_annotation(spark, stream, dictionary, out, checkpoint))

    replay_statuses(spark, tables, run_wave)
    return rows.read_annotation(spark, out)


def stream_ingest_landed(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    out, checkpoint = new_run_dir(spark, "ingested"), new_run_dir(spark, "checkpoint")

    def run_wave(landing: str, files_per_batch: int) -> None:
        stream = read_landed_stream(spark, landing, max_files_per_trigger=files_per_batch)
        run(rows.start_ingest(spark, stream, out, checkpoint))

    replay_landed_lines(spark, tables, run_wave)
    return rows.read_ingested(spark, out)[0]


def _event_time(spark: SparkSession, tables: str, start, read) -> DataFrame:
    prepare(spark)
    out, checkpoint = new_run_dir(spark, "event-time"), new_run_dir(spark, "checkpoint")

    def run_wave(landing: str, files_per_batch: int) -> None:
        stream = read_statuses_stream(spark, landing, max_files_per_trigger=files_per_batch)
        run(start(spark, stream, out, checkpoint))

    replay_statuses(spark, tables, run_wave)
    return read(spark, out)


def stream_trends_event_time(spark: SparkSession, tables: str) -> DataFrame:
    return _event_time(spark, tables, event_time.start_event_time_trends,
                       event_time.read_event_time_trends)


def stream_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    return _event_time(spark, tables, event_time.start_late_row_report, event_time.read_late_rows)
