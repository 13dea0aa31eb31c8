"""Physical plans: one scan of the posts, pushed filters, a broadcast
dictionary, partial aggregation and top-k, and no Python evaluation."""

from __future__ import annotations

import contextlib
import io

from trendwell.operators.mentions import post_entities
from trendwell.operators.windows import windowed_counts
from trendwell.plans import jobs
from trendwell.plans.trends import compat_mentions
from trendwell.sources.catalog import load_emoji_dictionary, read_emoji_catalog
from trendwell.sources.statuses import read_statuses

from conftest import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_k_plan(spark):
    df = jobs.top_k_counts(spark, tables("sf0.001"))
    plan = _plan(df)
    assert plan.count("statuses.parquet") == 1
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in plan
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "partial_count" in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python not in plan


def test_scan_reads_only_needed_columns(spark):
    df = jobs.trending_hashtags(spark, tables("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<received_at:timestamp,lang:string,text:string>" in plan


def test_no_python_anywhere(spark):
    t = tables("sf0.001")
    for job in (jobs.emoji_annotation, jobs.post_entities, jobs.running_totals,
                jobs.counter_increments_compat, jobs.ingest_landed_posts):
        plan = _plan(job(spark, t))
        assert "EvalPython" not in plan and "InPandas" not in plan


def _literal_mentions(spark, **options) -> str:
    folder = tables("sf0.001")
    dictionary = load_emoji_dictionary(read_emoji_catalog(spark, f"{folder}/emoji_catalog.parquet"), compat=True)
    return _plan(compat_mentions(read_statuses(spark, f"{folder}/statuses.parquet"), dictionary, **options))


def test_literal_leaderboard_shuffles_counts_only(spark):
    plan = _plan(jobs.leaderboard_compat(spark, tables("sf0.001")))
    shuffled = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert shuffled and all("key" in line or "kind" in line for line in shuffled)


def test_literal_mentions_with_posts_need_no_shuffle(spark):
    assert "Exchange" not in _literal_mentions(spark, with_post=True)


def test_literal_mentions_of_one_kind_need_no_shuffle(spark):
    assert "Exchange" not in _literal_mentions(spark, kinds=("emoji",), with_post=True)


def test_literal_counts_of_every_key_need_one_shuffle(spark):
    folder = tables("sf0.001")
    dictionary = load_emoji_dictionary(read_emoji_catalog(spark, f"{folder}/emoji_catalog.parquet"), compat=True)
    mentions = compat_mentions(read_statuses(spark, f"{folder}/statuses.parquet"), dictionary)
    assert _plan(windowed_counts(mentions)).count("Arguments: hashpartitioning") == 1


def test_post_entities_need_no_shuffle(spark):
    folder = tables("sf0.001")
    dictionary = load_emoji_dictionary(read_emoji_catalog(spark, f"{folder}/emoji_catalog.parquet"))
    assert "Exchange" not in _plan(post_entities(read_statuses(spark, f"{folder}/statuses.parquet"), dictionary))
