"""Find passages of test items in training documents through a positional inverted index.

The index holds, for each training word that matters, its places with the words around
them.  A passage is looked up by its rarest word in the corpus: every posting of that
word, moved by the word's offset in the passage, is a place where the passage may start,
and the words around it decide.  Everything is built-in expressions, joins and grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.llm.tables import saved, small

WINDOW_WORDS = 10
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of digits, letters and all characters beyond ASCII, with A-Z lower-cased; none for null."""
    # lower() does the same faster where there is nothing but ASCII.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def passages(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """All windows of the items' words with the items that have them; a shorter item is one window."""
    listed = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (listed.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), window_words).alias("passage"))
            .groupBy("passage").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def by_rarest_word(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """For each word that is some passage's rarest in the corpus: those passages and its offset in them."""
    terms = wanted.select("passage", "items", F.posexplode("passage").alias("offset", "term"))
    vocabulary = small(saved(terms.select("term").distinct(), "vocabulary"))
    counts = (docs.select(F.explode(words(F.col("text"))).alias("term")).join(vocabulary, "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    rarest = (terms.join(counts, "term", "left").groupBy("passage", "items")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("rarest")))
    return (rarest.where("rarest.n > 0")
            .groupBy(F.col("rarest.term").alias("term"))
            .agg(F.collect_list(F.struct(F.col("rarest.offset").alias("offset"), "passage", "items")).alias("sought")))


def find_passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slack: int | None = None) -> DataFrame:
    """Look up all windows of the items in all documents.

    Returns ``doc_id, n_words, start, passage, items, exact``: a row per match and one
    without a match for each document.  With ``slack``, passages whose words all lie within
    ``window_words + slack - 1`` words of their rarest one are returned too, with ``exact`` false.
    """
    sought = small(saved(by_rarest_word(saved(passages(items, window_words), "passages"), docs), "rarest-words"))
    # Outer, so that documents without words or without a match keep their first row.
    postings = (docs.select("doc_id", words(F.col("text")).alias("words"))
                .select("doc_id", "words", F.posexplode_outer("words").alias("place", "term"))
                .join(sought, "term", "left").where("sought is not null or place is null or place = 0"))
    reach = window_words - 1 + (slack or 0)
    near = postings.select(
        "doc_id", F.size("words").alias("n_words"), "place", "sought",
        F.when(F.col("sought").isNotNull(), F.slice("words", F.greatest(F.col("place") - reach, F.lit(0)) + 1, 2 * reach + 1)).alias("around"),
        F.least(F.col("place"), F.lit(reach)).alias("before"))
    rows = near.select("doc_id", "n_words", "place", "around", "before", F.explode_outer("sought").alias("s"))
    first = F.col("before") - F.col("s.offset")
    exact = F.coalesce((first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, F.size("s.passage")) == F.col("s.passage")), F.lit(False))
    matched = exact if slack is None else exact | F.coalesce(F.size(F.array_except("s.passage", "around")) == 0, F.lit(False))
    return (rows.withColumn("exact", exact).withColumn("matched", matched)
            .where("matched or place is null or place = 0")
            .select("doc_id", "n_words", *[F.when(F.col("matched"), c).alias(n) for n, c in (
                ("start", F.col("place") - F.col("s.offset")), ("passage", F.col("s.passage")), ("items", F.col("s.items")), ("exact", F.col("exact")))]))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is taken from test items.

    A document's word is hit if it lies in ``window_words`` consecutive words that an item has
    too; an item with fewer words counts if all of it occurs.  Returns ``doc_id, n_words, n_hit,
    item_ids``, one row per ``doc_id``: rows that share it are judged as one document.  Null and empty
    texts have no words; items without words match nothing; an item without id marks words
    but is not listed.  Other columns are ignored.
    """
    found = find_passages(docs, items, window_words)
    span = F.when(F.col("start").isNotNull(), F.struct(F.col("start"), (F.col("start") + F.size("passage")).alias("end")))
    merged = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, x: F.struct(F.greatest(done["end"], x["end"]).alias("end"),
                                 (done["n"] + F.greatest(x["end"] - F.greatest(done["end"], x["start"]), F.lit(0))).alias("n")))
    return (found.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set(span).alias("spans"),
                                        F.collect_set("items").alias("items"))
            .select("doc_id", "n_words", merged["n"].alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids")))
