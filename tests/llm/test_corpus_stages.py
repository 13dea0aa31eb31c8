"""Each stage of the corpus pipeline on small documents made up for these tests."""

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, size):
    pick = random.Random(seed)
    return " ".join(pick.choice("the of and to in was it with from some word river stone market".split()) for _ in range(size))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in rows], DOCS)


def kept(df):
    assert df.columns == [x.split()[0] for x in DOCS.split(", ")]
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_texts_in_no_known_language_go(spark):
    rows = [(i, prose(i, 60), "en") for i in range(40)] + [(50, None, "en"), (51, "12 + 3", "en"), (52, "", None), (53, prose(53, 9), None),
                                                           (54, "これは知らない言語で書かれた文章です" * 3, None), (53, "?", None)]
    left = pipeline.keep_known_languages(spark, documents(spark, rows), "")
    assert kept(left) == {i: t for i, t, _ in rows[:40] + rows[43:44]}


def test_repeated_lines_go_and_lengths_follow(spark):
    rows = [(1, "a\nb\nc\nd", "en"), (2, "x\na\nb\nc", "en"), (3, "a\nb\nc", "en"), (4, " ", None)]
    left = pipeline.cut_repeated_lines(spark, documents(spark, rows), "")
    assert {(r["doc_id"], r["text"], r["n_chars"]) for r in left.collect()} == {(1, "a\nb\nc\nd", 7), (2, "x", 1), (4, " ", 1)}


def test_one_document_of_each_class_stays(spark):
    one, other = prose(1, 80), prose(2, 80)
    rows = [(7, one, "en"), (3, one, "en"), (9, one.upper(), None), (4, other, "en"), (5, None, None), (6, None, None)]
    assert kept(pipeline.keep_one_of_each_class(spark, documents(spark, rows), "")).keys() == {3, 4, 5, 6}


def test_documents_with_benchmark_passages_go(spark, scratch):
    item = prose(5, 12)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"{prose(6, 20)} {item}", "en"), (2, prose(7, 40), "en"), (3, None, "en"), (4, item[:30], "en")]
    assert kept(pipeline.drop_contaminated(spark, documents(spark, rows), scratch)).keys() == {2, 3, 4}


def test_all_stages_in_a_row(spark, scratch):
    spark.createDataFrame([(1, prose(99, 12))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(i, prose(i, 60), "en") for i in range(20)] + [(30, prose(3, 60), "en"), (31, f"{prose(99, 12)} {prose(31, 50)}", "en"), (32, None, None)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    packed = pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == set(range(20))


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_no_documents_stay_none(spark, scratch, name, stage):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert stage(spark, documents(spark, []), scratch).collect() == []
