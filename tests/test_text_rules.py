"""Hashtag, URL and host rules on hand-made texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendwell.functions.text import hashtags, hosts, urls
from trendwell.operators import mentions as m

from helpers import statuses

HASHTAG_CASES = [
    ("#a #a #A #a, # x#b", ["#a", "#a", "#A", "#a,", "#"]),
    ("x\n#b #c\n#d", ["#c\n#d"]),
    ("  #dbl  spaces #end ", ["#dbl", "#end"]),
    ("＃wide ##twice", ["##twice"]),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize("text,expected", HASHTAG_CASES)
def test_hashtags_split_on_single_spaces(spark, text, expected):
    row = spark.createDataFrame([(text,)], "text string").select(hashtags("text")).first()[0]
    assert row == expected


def test_hashtags_equal_split_and_filter(spark):
    texts = ["#a  #b", " #x", "#", "a#b #c#d", "#é #é", "#a\t#b", "# #"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(hashtags("text")).collect()]
    assert got == [[p for p in t.split(" ") if p.startswith("#")] for t in texts]


LINK_CASES = [
    ("https://a.example/x https://a.example/x",
     ["https://a.example/x", "https://a.example/x"], ["a.example", "a.example"]),
    ("(https://a.example/x), https://b.example, ok",
     ["https://a.example/x),", "https://b.example,"], ["a.example", "b.example,"]),
    ("HTTPS://A.example/x http://u@b.example:8080/y",
     ["HTTPS://A.example/x", "http://u@b.example:8080/y"], ["A.example", "b.example"]),
    ("sftp://c.example/f https://d.example/café!",
     ["ftp://c.example/f", "https://d.example/caf"], ["c.example", "d.example"]),
    ("https:// http:\\\\g.example", ["https://", "http:\\\\g.example"], []),
    ("https://www.instagram.com/p pic.twitter.com/a", ["https://www.instagram.com/p"], ["www.instagram.com"]),
    ("telnet://e.example http://f.example:80x/", ["telnet://e.example", "http://f.example:80x/"],
     ["e.example", "f.example"]),
    (None, [], []),
]


@pytest.mark.parametrize("text,expected_urls,expected_hosts", LINK_CASES)
def test_urls_and_hosts(spark, text, expected_urls, expected_hosts):
    df = spark.createDataFrame([(text,)], "text string")
    u, h = df.select(urls("text").alias("u"), hosts(urls("text")).alias("h")).first()
    assert u == expected_urls
    assert h == expected_hosts


def test_link_mentions_per_kind(spark):
    rows = [(0, "en", t) for t, _, _ in LINK_CASES if t is not None]
    df = statuses(spark, rows)
    assert m.secure_url_mentions(df).count() == 2 + 2 + 0 + 1 + 1 + 1 + 0
    photo = sorted(r.key for r in m.photo_host_mentions(df).collect())
    assert photo == ["www.instagram.com"]
    assert m.distinct_urls_per_post(df).count() == 1 + 2 + 2 + 2 + 2 + 1 + 2


def test_photo_hosts_are_case_sensitive_substrings(spark):
    df = statuses(spark, [(0, "en", "http://notinstagram.example https://h.example/instagram "
                                    "https://Instagram.example/x https://pic.twitter.com/a")])
    keys = sorted(r.key for r in m.photo_host_mentions(df).collect())
    assert keys == ["notinstagram.example", "pic.twitter.com"]


def test_all_entity_mentions_equal_single_extractors(spark):
    texts = [t for t, _, _ in LINK_CASES if t] + [t for t, _ in HASHTAG_CASES if t]
    df = statuses(spark, [(i, "en", t) for i, t in enumerate(texts)])
    combined = m.all_entity_mentions(df, None, ("hashtag", "url", "domain", "photo"))
    for kind, single in (("hashtag", m.hashtag_mentions), ("url", m.secure_url_mentions),
                         ("domain", m.domain_mentions), ("photo", m.photo_host_mentions)):
        a = sorted(tuple(r) for r in combined.where(F.col("kind") == kind).drop("kind").collect())
        b = sorted(tuple(r) for r in single(df).collect())
        assert a == b, kind
