"""The trend store: idempotent batches, any split into batches, restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from trendwell import schemas
from trendwell.plans import jobs
from trendwell.plans.store import TrendStore
from trendwell.sinks import snapshots as snap

from conftest import tables
from helpers import T0, statuses


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _store(spark, scratch, name, **kw):
    return TrendStore(spark, os.path.join(scratch, name), **kw).create(kw.pop("base", None))


def test_split_batches_equal_one_batch_and_retries_change_nothing(spark, scratch):
    t = tables("sf0.001")
    rows = jobs._statuses(spark, t)
    catalog = jobs._catalog(spark, t)
    whole = _store(spark, scratch, "whole")
    d = whole.dictionary(catalog)
    whole.apply(rows, 0, d)
    whole.finish()
    split = _store(spark, scratch, "split")
    d2 = split.dictionary(catalog)
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=7)
    for i, part in enumerate(parts):
        split.apply(part, i, d2)
        split.apply(part, i, d2)
    split.finish()
    split.finish()
    assert _rows(whole.board()) == _rows(split.board())
    assert _rows(whole.top_k()) == _rows(split.top_k())
    assert _rows(whole.board()) == _rows(jobs.collect_trends_batch(spark, t))


def test_board_equals_rankings_for_any_window_length(spark, scratch):
    """The board, kept up batch by batch, equals leaderboards and counters computed anew."""
    t = tables("sf0.001")
    store = _store(spark, scratch, "minutes", seconds=60)
    dictionary = store.dictionary(jobs._catalog(spark, t))
    for i, part in enumerate(jobs._statuses(spark, t).randomSplit([0.5, 0.5], seed=2)):
        store.apply(part, i, dictionary)
    store.finish()
    stored = store.board()
    counters = {r["entry_key"]: r["entry_value"] for r in stored.where("cache = 'Total'").collect()}
    assert counters == {r["metric"]: r["value"] for r in jobs.acc.totals(store.volume(), store.top_k(), seconds=60).collect()}
    assert counters["TI"] % 60 == 0
    boards = stored.where("cache <> 'Total'")
    named = store.leaderboard().select(jobs.acc.cache_of("kind").alias("cache"), F.col("key").alias("entry_key"),
                                       F.col("n").alias("entry_value"))
    assert _rows(boards.select("cache", "entry_key", "entry_value")) == _rows(named)


def test_merge_is_not_applied_twice(spark, scratch):
    t = tables("sf0.001")
    base = spark.read.schema(schemas.BOARD_ENTRIES).parquet(f"{t}/board_entries.parquet")
    store = TrendStore(spark, os.path.join(scratch, "merge")).create(base)
    d = store.dictionary(jobs._catalog(spark, t))
    store.apply(jobs._statuses(spark, t), 0, d)
    store.finish()
    first = _rows(store.board())
    store.create(base)
    store.apply(jobs._statuses(spark, t), 0, d)
    store.finish()
    assert _rows(store.board()) == first
    assert _rows(jobs.merge_board_store(spark, t)) == first


def test_snapshot_text_reads_back_in_rank_order(spark, scratch):
    t = tables("sf0.001")
    ranked = jobs.tr.ranked_counts(jobs._statuses(spark, t), jobs._dictionary(spark, t))
    clean = ranked.join(
        ranked.where(F.col("key").contains("\n") | F.col("key").contains("\r"))
        .select("kind", "window_start").distinct(), ["kind", "window_start"], "left_anti")
    assert _rows(jobs.snapshot_roundtrip(spark, t)) == _rows(clean.select("kind", "window_start", "rank", "key", "n"))


def test_key_that_breaks_into_well_formed_lines_leaves_out_its_output(spark, scratch):
    """The keys are made up for this test."""
    ranked = spark.sql("""SELECT 'hashtag' AS kind, timestamp_seconds(s) AS window_start, r AS rank, k AS key, 3L AS n
                          FROM VALUES (0, 1, '#a)\\n(2,#b'), (0, 2, '#c'), (1, 1, '#d') AS t(s, r, k)""")
    path = os.path.join(scratch, "broken")
    snap.write_snapshots(ranked, path)
    back = snap.roundtrip_counts(snap.read_snapshots(spark, path), snap.snapshot_lines(ranked))
    assert [r["key"] for r in back.collect()] == ["#d"]


def test_text_outputs_are_dealt_evenly_and_keep_their_order(spark, scratch, monkeypatch):
    """One kind has most of the lines and another most of the outputs; the keys are made up for this test."""
    monkeypatch.setattr(snap, "OUTPUTS_PER_TASK", 50)
    monkeypatch.setattr(snap, "LINES_PER_PART", 1000)
    lines = spark.sql("""SELECT 'url' AS kind, timestamp_seconds(0) AS window_start, CAST(id + 1 AS INT) AS rank, concat('(1,', id, ')') AS line FROM range(3500)
                         UNION ALL SELECT 'photo', timestamp_seconds(id), 1, '(1,p)' FROM range(400)""")
    path = os.path.join(scratch, "dealt")
    snap.write_lines(lines, path)
    written = spark.read.text(path).select("kind", "window", "value", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task"))
    outputs = written.select("kind", "window", "task").distinct().groupBy("task").count().collect()
    assert sum(r["count"] for r in outputs) == 404 and max(r["count"] for r in outputs) <= 100
    back = snap.read_snapshots(spark, path).where("kind = 'url'").orderBy("rank").collect()
    assert [r["line"] for r in back] == [f"(1,{i})" for i in range(3500)]


def _posts(spark, *seconds):
    """Posts made up for these tests, one per second given, each with one of two hashtags."""
    return statuses(spark, [(s, "en", f"#tag{s % 2}") for s in seconds])


def test_windows_are_published_once_they_are_complete(spark, scratch):
    store = _store(spark, scratch, "closed", kinds=("hashtag",))
    published = lambda: {(r["window_start"] - T0).seconds: r["n"] for r in store.volume().collect()}
    files = lambda: {x for x in spark.read.parquet(store.table("topk")).inputFiles()}
    store.apply(_posts(spark, 0, 1, 1, 2), 0, None)
    assert published() == {0: 1, 1: 2}
    before = files()
    store.apply(_posts(spark, 2, 2), 1, None)
    assert published() == {0: 1, 1: 2}
    store.apply(_posts(spark, 700), 2, None)
    assert published() == {0: 1, 1: 2, 2: 3} and before <= files()
    store.finish()
    assert published() == {0: 1, 1: 2, 2: 3, 700: 1}
    assert spark.read.parquet(store.table("topk")).count() == 4


def test_late_posts_replace_their_window(spark, scratch):
    """Also where a retried batch has done so already, and where nothing else is left of an earlier batch."""
    batches = [(5,), (9, 6), (5, 5, 12), (6,), (1, 12, 13), (9, 9)]
    for compat in (False, True):
        store = _store(spark, scratch, f"late-{compat}", compat=compat, kinds=("hashtag", "domain"))
        for i, seconds in enumerate(batches):
            store.apply(_posts(spark, *seconds), i, None)
            store.apply(_posts(spark, *seconds), i, None)
        store.finish()
        whole = _store(spark, scratch, f"whole-{compat}", compat=compat, kinds=("hashtag", "domain"))
        whole.apply(_posts(spark, *[s for b in batches for s in b]), 0, None)
        whole.finish()
        for table in ("board", "top_k", "volume", "window_counts"):
            assert _rows(getattr(store, table)()) == _rows(getattr(whole, table)()), table


def test_literal_counters_for_any_split(spark, scratch):
    t = tables("sf0.001")
    rows = jobs._statuses(spark, t)
    expected = {("Total", r["metric"], r["value"]) for r in jobs.totals_compat(spark, t).collect()}
    caches = jobs.acc.CACHES
    expected |= {(caches[r["kind"]], r["key"], r["n"]) for r in jobs.leaderboard_compat(spark, t).collect()}
    middle = rows.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    in_order = [rows.where(F.col("received_at") < middle), rows.where(F.col("received_at") >= middle)]
    for name, parts in (("order", in_order), ("mixed", rows.randomSplit([0.4, 0.6], seed=5))):
        store = _store(spark, scratch, name, compat=True)
        dictionary = store.dictionary(jobs._catalog(spark, t))
        for i, part in enumerate(parts):
            store.apply(part, i, dictionary)
        store.finish()
        assert {tuple(r) for r in store.board().collect()} == expected


def test_boards_are_merged_now_and_then(spark, scratch, monkeypatch):
    monkeypatch.setattr("trendwell.plans.store.BATCHES_PER_BOARD", 2)
    store = _store(spark, scratch, "merged", kinds=("hashtag",))
    for i in range(5):
        store.apply(_posts(spark, i, i + 1), i, None)
    store.finish()
    assert {r["batch_id"] for r in spark.read.parquet(store.table("board")).select("batch_id").distinct().collect()} == {2, 6}
    assert {tuple(r) for r in store.board().collect()} == {
        ("hashTag", "#tag0", 5), ("hashTag", "#tag1", 5), ("Total", "HTAG", 10), ("Total", "TW", 10), ("Total", "TI", 6)}


def test_rankings_are_saved_to_a_target_per_tracker(spark, scratch):
    store = _store(spark, scratch, "targets", kinds=("hashtag",))
    to = snap.SnapshotTarget(os.path.join(scratch, "saved"), {"hashtag": "tw/hashtag-"})
    store.apply(_posts(spark, 0, 0, 1), 0, None, to)
    store.finish(to)
    lines = {(r["target"], r["rank"], r["line"]) for r in snap.read_snapshot_lines(spark, to.path).collect()}
    millis = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert lines == {(f"tw/hashtag-{millis + 1000}.stream", 1, "(2,#tag0)"), (f"tw/hashtag-{millis + 2000}.stream", 1, "(1,#tag1)")}
    saved = spark.read.text(f"{to.path}/text")
    assert {(r["target"], r["value"]) for r in saved.collect()} == {(t, line) for t, _, line in lines}
