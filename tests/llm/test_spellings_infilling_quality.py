"""Grouping of spellings, infilling examples and quality rules against plain Python versions.

All words and texts are made up for these tests.
"""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from trendwell.llm.infilling import RankIndex, fill_in_middle, restored
from trendwell.llm.quality import judge_quality, learn_references
from trendwell.llm.spellings import group_spellings, letter_runs

DOCS = "doc_id long, text string"
SPACE = "[\x20\x09-\x0D]"


def expected_groups(counts, ratio=2):
    near = {w: [v for v in counts if v != w and one_apart(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("range_words", [1, 3, 10_000])
def test_near_words_equal_comparing_all(spark, range_words):
    """Few letters give many near words, runs of equal letters and ties; small ranges part the tries at many places."""
    pick = random.Random(range_words)
    words = {"".join(pick.choice("abé😀") for _ in range(pick.randint(3, 7))) for _ in range(250)}
    counts = {w: pick.choice([3, 4, 6, 8, 12, 24, 48]) for w in words}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x"), *[("rare!", "x")] * 2]
    found = group_spellings(spark.createDataFrame(rows, "word string, form string"), min_characters=3, range_words=range_words)
    assert {tuple(r) for r in found.collect()} == expected_groups(counts)


def test_forms_lead_to_a_root(spark):
    counts = {"abcde": 100, "abcd": 50, "abc": 25, "xbc": 12, "other": 3}
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    found = group_spellings(spark.createDataFrame(rows, "word string"), min_characters=3)
    assert {r["word"]: r["root"] for r in found.collect()} == {**dict.fromkeys(counts, "abcde"), "other": "other"}


def test_no_words_no_groups(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []
    assert letter_runs(spark.createDataFrame([(1, None), (2, "1 2")], DOCS)).collect() == []
    runs = letter_runs(spark.createDataFrame([(1, "Été-ÉTÉ Ab1cD")], DOCS))
    assert [r["word"] for r in runs.collect()] == ["Été", "ÉtÉ", "ab", "cd"]


def test_rank_index_finds_every_offset():
    import numpy as np
    pick = np.random.default_rng(1)
    for sizes in (pick.integers(1, 9, 5000), np.concatenate((np.ones(500, int), [10**7], pick.integers(1, 90_000, 500))), np.array([3]), np.array([], int)):
        offsets = np.cumsum(sizes)
        for error in (0, 10, 1000):
            assert (RankIndex(offsets, error)[np.arange(len(offsets))] == offsets).all() if len(offsets) else True


def expected_example(doc_id, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    one, two = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:one]), "".join(lines[one:two]), "".join(lines[two:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (60, 20)])
def test_examples_equal_cutting_line_by_line(spark, percent, suffix_first):
    pick = random.Random(percent)
    rows = [(i, "".join(pick.choice(["a", "é", "😀", "\n", "\r", " "]) for _ in range(pick.randint(0, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "\n"), (1003, "x <P> y\nz"), (1004, "<S>"), (1005, "line\n" * 300_000), (5, rows[5][1])]
    made = fill_in_middle(spark.createDataFrame([(*r, "o") for r in rows], DOCS + ", output string"), percent=percent, suffix_first_percent=suffix_first)
    found = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        assert tuple(r)[1:6] == expected_example(r["doc_id"], texts[r["doc_id"]], percent, suffix_first)
        assert r["back"] == (texts[r["doc_id"]] or "")


def expected_counts(text):
    text = text or ""
    words = [w for w in re.split(f"{SPACE}+", text) if w]
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACE[1:-1]}]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = collections.Counter(windows)
    again = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again), failed)


def test_base_rules_equal_counting_word_by_word(spark):
    pick = random.Random(2)
    text = lambda size, kinds: "".join(pick.choice(kinds) + pick.choice([" ", " ", "\n", "\t", " "]) for _ in range(size))
    rows = [(i, text(pick.randint(0, 120), ["a", "b", "C#", "é", "<1>"][:pick.randint(1, 5)])) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "\n \n"), (903, "one two three\n" * 20_000), (3, rows[3][1])]
    found = judge_quality(spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", n_words int"), []).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        assert tuple(r)[1:7] == expected_counts(texts[r["doc_id"]]), r
        assert r["kept"] == (not r["base_failed"])


def test_texts_unlike_their_language_go(spark):
    pick = random.Random(3)
    common, rare = ["the", "of", "and", "to", "in", "a", "is", "that"], [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(600)]
    prose = lambda size: " ".join(pick.choice(common if pick.random() < 0.5 else rare) for _ in range(size))
    docs = [(i, prose(pick.randint(60, 400)), "en") for i in range(200)] + [(500, None, "en"), (501, prose(99), None)]
    references = learn_references(spark.createDataFrame(docs, DOCS + ", lang string"))
    assert [r.lang for r in references] == ["en"]
    rows = [(i, prose(200)) for i in range(50)] + [(100, " ".join(pick.choice(rare) for _ in range(300))), (101, prose(200).upper()),
                                                   (102, " ".join(f"{pick.random():.6f}" for _ in range(200)))]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, DOCS), references).collect()}
    assert kept == {**dict.fromkeys(range(50), True), 100: False, 101: False, 102: False}


def test_no_documents_no_verdicts(spark):
    empty = spark.createDataFrame([], DOCS + ", lang string")
    assert learn_references(empty) == []
    assert judge_quality(empty, []).collect() == []
    assert fill_in_middle(empty).collect() == []
