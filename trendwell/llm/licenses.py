"""Find license notices in documents by MinHash over overlapping windows of words.

Windows of eight words have four shingles of five words each.  They are one word apart and
start before the text and end after it, so every shingle lies in four windows.  Twelve minimum
hashes make twelve bands of one row: a notice of a single shingle meets one of its windows with a
probability of over 0.999 at every place of a text, longer notices nearly always.  The
notice is then laid over the text at that place and its shingles are counted exactly.  Where
several notices share words of the text, such as those of two versions, the best match stands.
Everything is built-in expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwell.llm.contamination import words
from trendwell.llm.license_notices import NOTICES
from trendwell.llm.tables import saved, small

SHINGLE_WORDS = 5
WINDOW_SHINGLES = 4
CONTAINED = 0.8
#: Each picks the shingle whose hash is nearest to it; hashes are uniform, so every shingle is as likely.
MASKS = [(i * 0x9E3779B97F4A7C15) % 2**64 - 2**63 for i in range(1, 13)]


def _window_minima(texts: DataFrame) -> DataFrame:
    """The minimum shingles of every window under all masks, each once, as ``key``.

    Keeps the columns of ``texts``; ``words`` gives the text.  ``window`` is the place of the
    window's first word, negative before the text, and ``hash_0`` and so on are its shingles, null outside the text.
    """
    starts = F.sequence(F.lit(1 - WINDOW_SHINGLES), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(1 - WINDOW_SHINGLES)))
    # Outer: otherwise Spark would split each text twice, once to leave out empty lists.
    placed = texts.select("*", F.explode_outer(starts).alias("window"))
    whole = lambda i: (F.col("window") + i >= 0) & (F.col("window") + i + SHINGLE_WORDS <= F.size("words"))
    word = lambda i: F.get("words", F.col("window") + i)
    names = [f"hash_{i}" for i in range(WINDOW_SHINGLES)]
    hashed = placed.select("*", *[F.when(whole(i), F.xxhash64(*[word(i + j) for j in range(SHINGLE_WORDS)])).alias(name)
                                  for i, name in enumerate(names)])
    minima = [F.least(*[F.col(name).bitwiseXOR(F.lit(mask)) for name in names]).bitwiseXOR(F.lit(mask)) for mask in MASKS]
    return hashed.select("*", F.explode_outer(F.array_distinct(F.array(*minima))).alias("key"))


def _place_of_key() -> Column:
    """The place of the word at which a window's minimum starts."""
    at = F.lit(0)
    for i in range(1, WINDOW_SHINGLES):
        at = F.when(F.col("key") == F.col(f"hash_{i}"), i).otherwise(at)
    return F.col("window") + at


def _shingles(listed: Column) -> Column:
    """A hash for every five consecutive words."""
    starts = F.slice(F.sequence(F.lit(1), F.size(listed) + 1), 1, F.greatest(F.size(listed) - SHINGLE_WORDS + 1, F.lit(0)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(listed, i, SHINGLE_WORDS)))


def find_licenses(docs: DataFrame, notices: DataFrame | None = None, contained: float = CONTAINED) -> DataFrame:
    """Find the notices of which a document has at least the share ``contained`` of all shingles in one place.

    ``notices`` has ``license, text``; several texts may stand for one license.  Words are
    compared without regard to case and punctuation.  Of notices that share words of the text, only the
    one with the largest share counts, then the longest; equals all count.  Returns ``doc_id, license, containment,
    first_word, n_places``: a row for each license that a document names, with the best match's share and
    the place of the first.  Texts and notices of fewer than five words, null included, match
    nothing.  Rows with the same ``doc_id`` are judged as one document; other columns are ignored.
    """
    if notices is None:
        notices = docs.sparkSession.createDataFrame(NOTICES, "license string, text string")
    templates = notices.select("license", words(F.col("text")).alias("words"))
    known = (_window_minima(templates).where("key is not null")
             .select("key", "license", _shingles(F.col("words")).alias("notice"), _place_of_key().alias("offset")).distinct())
    known = small(saved(known, "notices"))

    # Words put in or left out move the rest of the notice by a little.
    size = F.size("notice")
    room = F.ceil(size * (1 - contained)).cast("int")
    start = _place_of_key() - F.col("offset")
    low = F.greatest(start - room, F.lit(0))
    around = F.slice("words", low + 1, F.greatest(start + size + room - low, F.lit(0)) + SHINGLE_WORDS - 1)
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    met = (_window_minima(texts).join(known, "key")
           .select("doc_id", "license", "notice", F.greatest(start, F.lit(0)).alias("start"), _place_of_key().alias("place"), around.alias("around")))
    share = F.size(F.array_intersect("notice", _shingles(F.col("around")))) / F.size(F.array_distinct("notice"))
    # Kept out of a filter before the grouping: Spark would make it part of the join, which would then copy every text for each window.
    matches = (met.select("doc_id", "license", "start", "place", F.struct(share.alias("share"), F.size("notice").alias("size")).alias("match"))
               .groupBy("doc_id", "place", "license", "start", "match.size").agg(F.max("match").alias("match"))
               .where(F.col("match.share") >= contained))
    best = F.max("match").over(Window.partitionBy("doc_id", "place"))
    return (matches.withColumn("stands", F.col("match") == best)
            .groupBy("doc_id", "license", "start", "size").agg(F.min("stands").alias("stands"), F.max("match.share").alias("share")).where("stands")
            .groupBy("doc_id", "license").agg(F.max("share").alias("containment"), F.min("start").alias("first_word"),
                                              F.count_distinct("start").alias("n_places")))
