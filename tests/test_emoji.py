"""The emoji dictionary and labels, under the default and the compat rule."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from trendwell.operators import mentions as m
from trendwell.plans import trends as tr
from trendwell.sources.catalog import (
    BROADCAST_MAX_ROWS,
    emoji_dictionary, emoji_dictionary_rejects, load_emoji_dictionary, read_emoji_json,
)

from helpers import FIXTURE_CATALOG, catalog, statuses

CASES = [
    ("👌x☀\n❤", ["OK-HAND-SIGN", "BLACK-SUN-WITH-RAYS", "HEAVY-BLACK-HEART"],
     ["BLACK-SUN-WITH-RAYS", "HEART-ON-FIRE"]),
    ("📋📋y", ["CLIPBOARD"] * 2, []),
    ("✂😃z✂", ["BLACK-SCISSORS", "SMILING-FACE-WITH-OPEN-MOUTH", "BLACK-SCISSORS"], ["BLACK-SCISSORS"] * 2),
    ("#a ❤", ["HEAVY-BLACK-HEART"], ["HASH-KEY", "HEART-ON-FIRE"]),
    ("♀ ☀", ["BLACK-SUN-WITH-RAYS"], ["BLACK-SUN-WITH-RAYS"]),
    ("", [], []),
    (None, [], []),
]


@pytest.fixture(scope="module")
def fixture_catalog(spark):
    return catalog(spark, FIXTURE_CATALOG)


def test_dictionary_sizes(spark, fixture_catalog):
    assert emoji_dictionary(fixture_catalog).count() == 10
    assert emoji_dictionary(fixture_catalog, compat=True).count() == 11


def test_dictionary_rejects(spark):
    # Made-up catalog rows, one per way an entry can be rejected or overridden.
    rows = [("2615", "FIRST"), ("2615", "SECOND"), ("", "EMPTY"), (" 2615", "PADDED"),
            ("U+1F600", "PREFIXED"), ("26ZZ", "NOT HEX"), ("110000", "TOO LARGE"),
            ("1F44B-1F3FB", "TONE"), ("2640", None), ("1f60b", "LOWER"), ("2615-fe0f", "LAST")]
    cat = catalog(spark, rows)
    got = {r.entry_no: r.reason for r in emoji_dictionary_rejects(cat).collect()}
    assert got == {0: "overridden", 1: "overridden", 2: "bad_unified", 3: "bad_unified",
                   4: "bad_unified", 5: "bad_unified", 6: "bad_unified", 7: "sequence",
                   8: "null_name"}
    kept = {r.cp: (r.entry_no, r.label) for r in emoji_dictionary(cat).collect()}
    assert kept == {0x2615: (10, "&LAST"), 0x1F60B: (9, "&LOWER")}


def test_names_keep_their_spaces(spark):
    cat = catalog(spark, [("2702", "TRAILING "), ("2764", "DOUBLE  SPACE")])
    labels = sorted(r.label for r in emoji_dictionary(cat).collect())
    assert labels == ["&DOUBLE--SPACE", "&TRAILING-"]


@pytest.mark.parametrize("compat", [False, True])
def test_labels_in_text_order(spark, fixture_catalog, compat):
    dictionary = load_emoji_dictionary(fixture_catalog, compat=compat)
    df = statuses(spark, [(0, "en", t) for t, _, _ in CASES])
    got = {r.status_id: r.emoji for r in m.emoji_annotation(df, dictionary).collect()}
    for i, (_, default, literal) in enumerate(CASES):
        expected = ["&" + x for x in (literal if compat else default)]
        assert got[i + 1] == expected
    text = {r.status_id: r.emoji_text for r in m.emoji_annotation(df, dictionary).collect()}
    assert text[1] == "".join("&" + x + " " for x in (CASES[0][2] if compat else CASES[0][1]))
    mentions = m.emoji_mentions(df, dictionary).groupBy("status_id").count().collect()
    assert {r.status_id: r["count"] for r in mentions} == {
        i + 1: len(c[2] if compat else c[1]) for i, c in enumerate(CASES) if (c[2] if compat else c[1])}


def test_candidate_pattern_skips_unused_scripts(spark, fixture_catalog):
    dictionary = load_emoji_dictionary(fixture_catalog)
    df = spark.createDataFrame([("日本語のテキスト ✂ abc",)], "text string")
    assert df.select(m.emoji_candidates("text", dictionary)).first()[0] == ["✂"]


def test_compat_empty_keys(spark, fixture_catalog):
    dictionary = load_emoji_dictionary(fixture_catalog, compat=True)
    df = statuses(spark, [(0, "en", "😃 only"), (0, "en", "✂ ✂"), (0, "en", None), (0, "fr", "✂")])
    top = tr.trending_compat(df, dictionary, "emoji", k=5).collect()
    assert sorted((r.key, r.n, r.rank) for r in top) == [("", 2, 1), ("&BLACK-SCISSORS", 2, 2)]


def test_post_entities_arrays_never_null(spark, fixture_catalog):
    dictionary = load_emoji_dictionary(fixture_catalog)
    df = statuses(spark, [(0, "en", None), (0, "en", "#a ✂ https://x.example/p")])
    rows = {r.status_id: r for r in m.post_entities(df, dictionary).collect()}
    assert rows[1].hashtags == [] and rows[1].urls == [] and rows[1].hosts == [] and rows[1].emoji == []
    assert rows[2].hashtags == ["#a"] and rows[2].hosts == ["x.example"]
    assert rows[2].emoji == ["&BLACK-SCISSORS"]
    assert m.post_entities(df, dictionary).where(F.col("emoji").isNull()).count() == 0


def test_json_file_is_read_past_bad_objects(spark, scratch):
    """The file is made up for this test; places count all elements, whatever they are."""
    with open(f"{scratch}/emoji.json", "w", encoding="utf-8") as file:
        file.write("""[
          {"name": "FIRST", "unified": "2702", "extra": {"name": "x"}},
          {"unified":
             "2764"},
          7, null, "text", ["2615"],
          {"name": 5, "unified": "26BD"}, {"unified": 2728, "name": "NUMBER"},
          {"unified": "2615-fe0f", "name": "HOT \\u0041"}, {"unified": "2702", "name": "LAST"}
        ]""")
    catalog = read_emoji_json(spark, f"{scratch}/emoji.json")
    assert catalog.count() == 10
    assert {tuple(r) for r in emoji_dictionary(catalog).collect()} == {(0x2702, 9, "LAST", "&LAST"), (0x2615, 8, "HOT A", "&HOT-A")}


def test_labels_are_equal_with_a_large_dictionary(spark):
    posts = statuses(spark, [(0, "en", "\u2702 a \U0001F60B#\u2764\u2702 \u2603"), (1, "en", None), (2, "en", "1 #x")])
    for compat in (False, True):
        dictionary = load_emoji_dictionary(catalog(spark, FIXTURE_CATALOG), compat)
        labels = [sorted(m.emoji_labels(posts, d, ("status_id",)).collect())
                  for d in (dictionary, replace(dictionary, rows=BROADCAST_MAX_ROWS + 1))]
        assert labels[0] == labels[1]
        assert [len(row["emoji"]) for row in labels[0]] == ([4, 0, 1] if compat else [4, 0, 0])
