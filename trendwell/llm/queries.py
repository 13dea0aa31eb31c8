"""The corpus operators applied to a folder of Parquet tables.

Each function takes a session and the folder that holds ``documents.parquet`` and the
other tables.  Functions that need a tokenizer read it from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.llm.contamination import contamination
from trendwell.llm.infilling import fill_in_middle, restored
from trendwell.llm.language import held_out, identify_language, learn_languages
from trendwell.llm.licenses import find_licenses
from trendwell.llm.near_duplicates import near_duplicates
from trendwell.llm.nearest import nearest
from trendwell.llm.packing import pack_documents
from trendwell.llm.quality import judge_quality, learn_references
from trendwell.llm.repeated_lines import remove_repeated_lines
from trendwell.llm.repeated_passages import remove_repeated_passages
from trendwell.llm.repeated_strings import remove_repeated_strings
from trendwell.llm.urls import ALLOW, BLOCK, UrlRule, judge_urls

TOKENIZER = "byte_bpe_50k.json"
URL_RULES = [UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "example.org", "/es/"), UrlRule(BLOCK, "example.org", "/en/1"),
             UrlRule(ALLOW, "com", "/fr/"), UrlRule(BLOCK, "com", "/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in training sequences of at most 2,048 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names."""
    return find_licenses(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out("doc_id")))
    return identify_language(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address allowed or blocked."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words lie in passages of benchmark items."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth."""
    return nearest(_table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without runs of lines that came before."""
    return remove_repeated_lines(_table(spark, folder, "documents"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that a smaller one has."""
    return remove_repeated_strings(_table(spark, folder, "documents")).drop("kept")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words found elsewhere."""
    return remove_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest one of its near-duplicates."""
    return near_duplicates(_table(spark, folder, "documents"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text restored from it."""
    made = fill_in_middle(_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document kept or not, compared with all documents of each language."""
    docs = _table(spark, folder, "documents")
    return judge_quality(docs, learn_references(docs))
