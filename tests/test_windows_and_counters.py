"""Windows, top-k, leaderboards and counters on a hand-worked sequence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendwell.operators import accumulate as acc
from trendwell.operators import mentions as m
from trendwell.operators.windows import rank_counts, windowed_counts
from trendwell.plans import trends as tr

from helpers import catalog, statuses

SEQUENCE = [
    (0, "en", "#a #a #a #b #b #c"),
    (0, "fr", "#a"),
    (1, "en", "#c #c #c #b #b #a"),
    (3, "en", "#a"),
    (3, "en", "plain"),
]


@pytest.fixture()
def seq(spark):
    return statuses(spark, SEQUENCE)


def _top(seq, k):
    mentions = m.all_entity_mentions(tr.english(seq), None, ("hashtag",))
    return rank_counts(windowed_counts(mentions), k=k)


def test_top_two_and_running_counts(seq):
    top = _top(seq, 2)
    rows = sorted((r.window_start.second, r.key, r.n) for r in top.collect())
    assert rows == [(0, "#a", 3), (0, "#b", 2), (1, "#b", 2), (1, "#c", 3), (3, "#a", 1)]
    running = sorted((r.window_start.second, r.key, r.running_n)
                     for r in acc.running_counts(top).collect())
    assert [x[2] for x in running] == [3, 2, 4, 3, 4]


def test_leaderboards(seq):
    assert sorted(tuple(r) for r in acc.leaderboard(_top(seq, 2)).collect()) == [
        ("hashtag", "#a", 4), ("hashtag", "#b", 4), ("hashtag", "#c", 3)]
    assert sorted(tuple(r) for r in acc.leaderboard(_top(seq, None)).collect()) == [
        ("hashtag", "#a", 5), ("hashtag", "#b", 4), ("hashtag", "#c", 4)]


def test_zero_filled_volume_and_totals(seq):
    volume = acc.post_volume(tr.english(seq))
    filled = [r.n for r in acc.zero_filled_volume(volume).orderBy("window_start").collect()]
    assert filled == [1, 1, 0, 2]
    assert acc.observed_time(volume).first().seconds == 4
    totals = {r.metric: r.value for r in acc.totals(volume, _top(seq, 2), ("hashtag",)).collect()}
    assert totals == {"TW": 4, "TI": 4, "HTAG": 11}
    exact = {r.metric: r.value for r in acc.totals(volume, _top(seq, None), ("hashtag",)).collect()}
    assert exact["HTAG"] == 13


def test_compat_counter_assignment(seq):
    volume = acc.post_volume(tr.english(seq))
    inc = acc.counter_increments_compat(_top(seq, 2), volume, ("hashtag",))
    values = sorted((r.window_start.second, r.value) for r in inc.collect())
    assert values == [(0, 2), (1, 4), (3, 4)]
    totals = {r.metric: r.value for r in acc.totals_from_increments(volume, inc, ("hashtag",)).collect()}
    assert totals["HTAG"] == 10


def test_running_totals_end_at_totals(seq):
    volume = acc.post_volume(tr.english(seq))
    top = _top(seq, 2)
    running = acc.running_totals(volume, top, ("hashtag",))
    last = {r.metric: r.value for r in running.where(F.col("window_start") ==
                                                    running.agg(F.max("window_start")).first()[0]).collect()}
    assert last == {r.metric: r.value for r in acc.totals(volume, top, ("hashtag",)).collect()}


@pytest.mark.parametrize("k,expected_top,expected_domain", [
    (2, [("", 3), ("a.example", 2)], 2),
    (1, [("", 3)], 0),
])
def test_compat_empty_domain_keys(spark, k, expected_top, expected_domain):
    rows = [(0, "en", "no link"), (0, "en", "none"), (0, "en", None),
            (0, "en", "https://a.example"), (0, "en", "https://a.example"), (0, "en", "https://b.example")]
    df = statuses(spark, rows)
    dictionary = None
    from trendwell.sources.catalog import load_emoji_dictionary
    dictionary = load_emoji_dictionary(catalog(spark, [("2702", "X")]), compat=True)
    top = tr.compat_top_k(df, dictionary, ("domain",), k=k)
    assert sorted((r.key, r.n) for r in top.collect()) == expected_top
    volume = acc.post_volume(tr.english(df))
    inc = acc.counter_increments_compat(top, volume, ("domain",))
    assert sum(r.value for r in inc.collect()) == expected_domain


def test_sliding_windows_cover_sixty_seconds(seq):
    counts = tr.sliding_hashtag_counts(seq)
    a = counts.where(F.col("key") == "#a").collect()
    # '#a' appears at seconds 0, 1 and 3: windows start from -59 s up to 3 s.
    assert len(a) == 63
    assert max(r.n for r in a) == 5


def test_invariants_on_tables(spark):
    from conftest import tables
    from trendwell.plans import jobs
    t = tables("sf0.001")
    st = jobs._statuses(spark, t)
    d = jobs._dictionary(spark, t)
    mentions = tr.entity_mentions(st, d)
    counts = windowed_counts(mentions)
    per_kind = {r.kind: r.n for r in counts.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    assert per_kind == {r.kind: r["count"] for r in mentions.groupBy("kind").count().collect()}
    board = acc.leaderboard(rank_counts(counts, k=5)).alias("b")
    exact = acc.leaderboard_exact(mentions).alias("e")
    assert board.join(exact, ["kind", "key"]).where(F.col("b.n") > F.col("e.n")).count() == 0
    photo = m.photo_host_mentions(tr.english(st)).select("key").distinct()
    domains = m.domain_mentions(tr.english(st)).select("key").distinct()
    assert photo.subtract(domains).count() == 0
    again = windowed_counts(tr.entity_mentions(st.repartition(3), d))
    assert again.exceptAll(counts).count() == 0 and counts.exceptAll(again).count() == 0
