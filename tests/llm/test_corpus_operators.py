"""Corpus operators against brute-force versions on small rows made up for these tests."""

import collections
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from trendwell.llm import near_duplicates as near
from trendwell.llm.contamination import contamination
from trendwell.llm.language import identify_language, learn_languages
from trendwell.llm.licenses import find_licenses
from trendwell.llm.near_duplicates import near_duplicates
from trendwell.llm.nearest import nearest
from trendwell.llm.packing import best_fit, pack_documents
from trendwell.llm.queries import URL_RULES, tokenizer_path
from trendwell.llm.repeated_lines import remove_repeated_lines
from trendwell.llm.repeated_passages import remove_repeated_passages
from trendwell.llm.repeated_strings import remove_repeated_strings
from trendwell.llm.urls import ALLOW, BLOCK, UrlRule, judge_urls

DOCS = "doc_id long, text string"


def texts(seed, words, count):
    pick = random.Random(seed)
    base = [pick.choice(words) for _ in range(300)]
    rows = [(i, " ".join(base[(s := pick.randint(0, 200)):s + pick.randint(0, 90)])) for i in range(count)]
    return [*rows, (9998, ""), (9999, None)]


@pytest.mark.parametrize("size", [4, 35])
def test_passages_found_elsewhere_go(spark, size):
    rows = texts(size, ["ab", "c", "déf", "g"], 40)
    words = {d: (t or "").split() for d, t in rows}
    seen = collections.Counter(tuple(w[i:i + size]) for w in words.values() for i in range(len(w) - size + 1))
    expected = {}
    for doc, w in words.items():
        gone = [any(seen[tuple(w[j:j + size])] > 1 for j in range(max(0, i - size + 1), min(i, len(w) - size) + 1)) for i in range(len(w))]
        kept = " ".join(x for x, y in zip(w, gone, strict=True) if not y)
        expected[doc] = (kept, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCS), size, rows_per_block=16).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected


@pytest.mark.parametrize("size", [5, 50])
def test_strings_of_smaller_documents_go(spark, size):
    rows = texts(size, ["ab", "c\0", "é"], 40)
    data = {d: (t or "").encode() for d, t in rows}
    first = {}
    for doc, x in sorted(data.items()):
        for i in range(len(x) - size + 1):
            first.setdefault(x[i:i + size], doc)
    expected = {}
    for doc, x in data.items():
        gone = bytearray(len(x))
        for i in range(len(x) - size + 1):
            if first[x[i:i + size]] < doc:
                gone[i:i + size] = b"\1" * size
        expected[doc] = (bytes(a for a, b in zip(x, gone, strict=True) if not b), len(x), sum(gone), len(re.findall(b"\1+", gone)))
    found = remove_repeated_strings(spark.createDataFrame(rows, DOCS), size, rows_per_block=16).collect()
    assert {r[0]: (bytes(r[1]), *r[2:5]) for r in found} == expected


def test_items_are_found_in_documents(spark):
    rows = [(1, "x A b C d y"), (2, "a b, c?"), (3, None), (4, "b c d e f a b"), (5, "")]
    items = [(7, "a b c d"), (8, "F a"), (9, None), (7, "a b c d")]
    found = contamination(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"), 3).collect()
    assert {r[0]: (r[1], r[2], r[3]) for r in found} == {
        1: (6, 4, ["7"]), 2: (3, 3, ["7"]), 3: (0, 0, []), 4: (7, 5, ["7", "8"]), 5: (0, 0, [])}


def test_pieces_fill_sequences_without_gaps(spark):
    rows = [(i, "word " * (i * 7 % 90)) for i in range(60)] + [(99, None)]
    packed = pack_documents(spark.createDataFrame(rows, DOCS), tokenizer_path(), max_tokens=32).collect()
    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 32
    assert {r["doc_id"] for r in packed} == {d for d, _ in rows}


def test_pieces_have_the_ids_of_the_tokenizer(spark):
    """White space in all forms, signs, other scripts, an added token, and texts cut in pieces of which the first is shorter."""
    from tokenizers import Tokenizer
    pick = random.Random(8)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [(i, "".join(pick.choice([" ", "  ", "\n", "\t", "word", "don't", "é", "😀", "123", "!?", ".", "\u3000"]) for _ in range(i * 2))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "a <|endoftext|> b"), (103, "x" * 3000), (104, " " * 3000)]
    found = pack_documents(spark.createDataFrame(rows, DOCS), tokenizer_path(), max_tokens=32, with_ids=True).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in found}
    for doc, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 32 or 32, len(ids) + 1, 32)]
        assert sum(d == doc for d, _ in pieces) == len(cuts) - 1
        for n, (start, end) in enumerate(zip(cuts, cuts[1:])):
            r = pieces[doc, n]
            checksum = zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[start:end]))
            assert (r["start"], r["length"], r["ids"], r["ids_crc32"]) == (start, end - start, ids[start:end], checksum)


def test_every_capacity_binds():
    import numpy as np
    sizes = np.array([[3.0, 1, 9], [3, 1, 9], [2, 1, 4], [1, 1, 1]])
    chosen, count = best_fit(sizes, np.array([10.0, 2, 13]), np.ones(3))
    totals = np.array([sizes[chosen == i].sum(0) for i in range(count)])
    assert count == 2 and (totals <= [10, 2, 13]).all()


def test_language_of_unseen_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = learn_languages(labelled)
    rows = [(1, "The Dog!"), (2, "die katze"), (3, "12 ?"), (4, None), (5, "")]
    assert {r[0]: r[1] for r in identify_language(spark.createDataFrame(rows, DOCS), model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_longest_rule_judges_an_address(spark):
    rows = [(1, "https://M.Example.org/es/1?x"), (2, "http://a.org/es/"), (3, "http://x.com/de/1#y"), (4, None), (5, "x.com/de/"), (6, "http://x.org")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), URL_RULES).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in found} == {
        1: ("m.example.org", "/es/1", "example.org/es/"), 2: ("a.org", "/es/", "org/"), 3: ("x.com", "/de/1", "com/de/"),
        4: ("", "", None), 5: ("", "", None), 6: ("x.org", "", None)}


def test_small_hosts_lean_on_the_same_section_elsewhere(spark):
    """One host has labels for two sections; hosts with one page of each have none."""
    rows = [(i, f"http://a.org/{'good' if i % 2 else 'bad'}/{i}") for i in range(40)]
    rows += [(100 + i, f"http://b{i}.net/{'good' if i % 2 else 'bad'}/page") for i in range(10)]
    rules = [UrlRule(ALLOW, "org", "/good/"), UrlRule(BLOCK, "org", "/bad/")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {i: ALLOW if i % 2 else BLOCK for i, _ in rows}
    assert {r["template"] for r in found if r["page_id"] in (100, 101)} == {"/bad/page", "/good/page"}


def test_branches_far_down_a_path_are_told_apart(spark):
    """Only the fifth segment parts blocked from allowed pages; a rule judges those of the first days."""
    rows = [(i, f"http://a.org/2026/03/{i // 2}/news/{'good' if i % 2 else 'bad'}/{i}") for i in range(60)]
    rules = [UrlRule(ALLOW if i % 2 else BLOCK, "a.org", f"/2026/03/{i // 2}/news/{'good' if i % 2 else 'bad'}/") for i in range(40)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {i: ALLOW if i % 2 else BLOCK for i, _ in rows}


def test_nearest_equals_comparing_all(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(80)] + [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8)]
    rows += [(103, rows[0][1]), (104, rows[0][1])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0, k=3).collect()
    assert {r["vec_id"] for r in found if r["query_id"] == 0 and r["rank"] <= 2} == {103, 104}
    assert len(found) == 12


def test_later_runs_of_lines_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "a\nb\nz"), (4, None), (5, "")]
    found = remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r[0]: r[1] for r in found} == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb\nz", 4: None, 5: ""}


def test_rows_that_share_an_id_lose_their_own_lines(spark):
    """Another text under the same id keeps what does not repeat, and columns may have any name."""
    rows = [(1, "a\nb\nc", "x", 5), (2, "p\nq\na\nb\nc", "y", 5), (2, "p\nq\nr\ns\nt", "z", 5), (3, "d\ne\nf", "u", 5), (3, "d\ne\nf", "v", 5),
            (None, "k\nl\nm", "w", 5)]
    found = remove_repeated_lines(spark.createDataFrame(rows, DOCS + ", cut_text string, n_lines_removed long"))
    assert found.columns == ["doc_id", "text", "cut_text", "n_lines_removed"]
    assert {(r["cut_text"], r["text"], r["n_lines_removed"]) for r in found.collect()} == {
        ("x", "a\nb\nc", 0), ("y", "p\nq", 3), ("z", "p\nq\nr\ns\nt", 0), ("u", "d\ne\nf", 0), ("v", "d\ne\nf", 0), ("w", "k\nl\nm", 0)}


def test_later_paragraphs_of_one_or_two_lines_go(spark):
    line = lambda name, size: " ".join(f"{name}{i}" for i in range(size))
    one, half, rest, short = line("a", 50), line("b", 20), line("c", 30), line("d", 49)
    rows = [(1, f"{one}\nx"), (2, f"y\n{one}"), (3, one), (4, f"{half}\n\n{rest}\nz"), (5, f"v\n{half}\n{rest}"),
            (6, f"{rest}\n{half}"), (7, short), (8, f"{short}\nw"), (9, f"{one}\nu\n{one}")]
    found = remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r[0]: r[1] for r in found} == {**dict(rows), 2: "y", 3: "", 5: "v", 9: "u"}


def test_near_copies_share_a_class(spark):
    pick = random.Random(5)
    words = [str(pick.random())[2:] for _ in range(200)]
    near = [*words[:100], "other", *words[101:]]
    rows = [(5, " ".join(words)), (3, " ".join(near)), (9, " ".join(words)), (4, "quite another text"), (6, None), (7, "")]
    assert {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()} == {(5, 3), (3, 3), (9, 3), (4, 4), (6, 6), (7, 7)}


def test_texts_stay_in_place_when_few_share_a_band(spark, monkeypatch):
    plans = []

    def collect(texts):
        plans.append(texts._jdf.queryExecution().toString())
        return shingle_sets(texts)

    shingle_sets = near._shingle_sets
    monkeypatch.setattr(near, "_shingle_sets", collect)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with tables that are too large for Spark to send them around unasked.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        words = [f"word{i}" for i in range(200)]
        rows = [(1, " ".join(words)), (2, " ".join([*words[:100], "other", *words[101:]])), (3, "quite another text")]
        assert {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()} == {(1, 1), (2, 1), (3, 3)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]


def test_classes_of_many_near_copies_equal_brute_force(spark):
    """Copies of copies, and texts with a long passage in common: some reach others only through a third."""
    pick = random.Random(4)
    word = lambda: str(pick.random())[2:]
    passage, bodies = [word() for _ in range(100)], [[word() for _ in range(120)]]
    for _ in range(70):
        copy = list(pick.choice(bodies))
        for _ in range(pick.randint(0, 3)):
            copy[pick.randrange(len(copy))] = word()
        bodies.append(copy)
    bodies += [[word() for _ in range(pick.randint(5, 25))] + passage for _ in range(40)]
    pick.shuffle(bodies)
    sets = [{tuple(b[i:i + 5]) for i in range(len(b) - 4)} for b in bodies]
    expected = list(range(len(bodies)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if len(one & other) >= 0.8 * len(one | other) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    rows = [(i, " ".join(b)) for i, b in enumerate(bodies)]
    assert 5 < len(set(expected)) < 100
    assert {r[0]: r[1] for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()} == dict(enumerate(expected))


def test_notices_are_found_in_text(spark):
    rows = [(1, "Some words first. Released under the MIT license, and more words"), (2, "released under a license"), (3, None)]
    assert [(r["doc_id"], r["license"]) for r in find_licenses(spark.createDataFrame(rows, DOCS)).collect()] == [(1, "MIT")]


def test_notices_of_five_words_are_found_at_every_place(spark):
    pick = random.Random(6)
    word = lambda: f"w{pick.random()}"[4:]
    rows = [(i, " ".join([word() for _ in range(i % 8)] + ["Released under the MIT License"] + [word() for _ in range(i // 8 % 8)])) for i in range(6400)]
    assert find_licenses(spark.createDataFrame(rows, DOCS)).where("license = 'MIT'").count() >= 0.999 * len(rows)


def test_usual_forms_of_licenses_are_told_apart(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
           "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    forms = [
        ("GPL-2.0", gnu.format("program", ";", "General", ";", "2")), ("GPL-3.0", gnu.format("program", ":", "General", ",", "3")),
        ("LGPL-2.1", gnu.format("library", ";", "Lesser General", ";", "2.1")), ("MIT", "This project is licensed under the MIT License"),
        ("ISC", "It is released under the ISC license."), ("CC-BY-SA-3.0", "Text is available under CC BY-SA 3.0"),
        ("CC-BY-4.0", "Licensed under CC BY 4.0"), ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."), ("GPL-2.0", "GNU General Public License, version 2"),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License)"), ("LGPL-2.1", "under the GNU LGPL v2.1 or later"),
    ]
    rows = [(i, f"Some words first. {text} And some more words.") for i, (_, text) in enumerate(forms)]
    rows.append((99, "Licensed under the Apache License, Version 2.0. Released under the MIT License."))
    found = {(r["doc_id"], r["license"], r["n_places"]) for r in find_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {(i, name, 1) for i, (name, _) in enumerate(forms)} | {(99, "Apache-2.0", 1), (99, "MIT", 1)}
