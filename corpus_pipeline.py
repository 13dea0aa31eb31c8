"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before kept, and the folder of
tables.  All stages but the last return the columns of ``documents``.  Each row is judged by its own
text in the first two; the next two decide by ``doc_id``, so rows that share an id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.llm.contamination import contamination
from trendwell.llm.language import in_known_languages, learn_languages
from trendwell.llm.near_duplicates import near_duplicates
from trendwell.llm.packing import pack_documents
from trendwell.llm.queries import tokenizer_path
from trendwell.llm.repeated_lines import remove_repeated_lines
from trendwell.llm.tables import saved, without


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters, and those unlike every language that the labelled ones are in."""
    return in_known_languages(docs, learn_languages(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that came before; documents of which nothing is left go."""
    cut = remove_repeated_lines(docs)
    left = cut.where((F.col("n_lines_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates, keep the document with the smallest id."""
    return without(docs, near_duplicates(docs).where("doc_id <> class_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, found.where("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, with each stage's result written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs = saved(docs, f"stage-{number}")
    return docs
