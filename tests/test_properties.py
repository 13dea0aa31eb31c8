"""Property checks of the text rules against plain-Python statements of them."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from trendwell.functions.text import HOST_PATTERN, URL_PATTERN, hashtags, hosts, urls

PIECES = ["#", "##", " ", "  ", "\n", "\t", "＃", "a", "B", "é", "✂", "😋", ",", ".", ")", "(",
          "http", "https", "HTTPS", "ftp", "sftp", "file", "://", ":\\\\", "@", ":80", ":8x",
          "/", "?", "#x", "ex.test", "u@", "www.instagram.com", "pic.twitter.com", "-", "_"]

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=25).map("".join),
                 min_size=50, max_size=50)


def _split_rule(text: str) -> list[str]:
    return [p for p in text.split(" ") if p.startswith("#")]


def _python_urls(text: str) -> list[str]:
    return [m.group(0) for m in re.finditer(URL_PATTERN, text)]


def _python_hosts(found: list[str]) -> list[str]:
    out = []
    for u in found:
        m = re.match(HOST_PATTERN, u)
        if m and m.group(1):
            out.append(m.group(1))
    return out


@settings(max_examples=5, deadline=None)
@given(texts)
def test_rules_match_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    rows = df.select("text", hashtags("text").alias("h"), urls("text").alias("u"),
                     hosts(urls("text")).alias("d")).collect()
    for r in rows:
        assert r.h == _split_rule(r.text), r.text
        assert r.u == _python_urls(r.text), r.text
        assert r.d == _python_hosts(r.u), r.text
