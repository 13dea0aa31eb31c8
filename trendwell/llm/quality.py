"""Judge texts by fixed rules and by how far they are from ordinary text of their language.

The share of each class of characters and of each common word is compared with that of a
language as a whole, by Jensen-Shannon distance.  Lists, shouting, symbols and repeated words
have other shares.  Everything about a text is worked out within its row, so judging needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwell.llm.tables import saved

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: Classes of characters that are counted.  Small letters are one more, and all others, beyond ASCII above all, are the last.
CLASSES = {"spaces": SPACE, "symbols": SYMBOLS, "capitals": "A-Z", "digits": "0-9", "punctuation": r"!\x22'()+,\-./:;=?@\[\\\]^_`{}~"}
REPEATED_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
COMMON_WORDS = 100
#: At most so many languages are references, those with most texts.
LANGUAGES = 50
#: Below so many words the common words say nothing.
MIN_WORDS_FOR_HISTOGRAM = 50
#: The largest distance of a long text, and what is added to it over the root of the number of words: a short text is
#: further from its language by chance.
WORD_DISTANCE, WORD_CHANCE = 0.2, 2.6
CLASS_DISTANCE, CLASS_CHANCE = 0.15, 1.25


@dataclass(frozen=True)
class Reference:
    """A language: the share of each class of characters, and of each word that is common in some language."""

    lang: str
    classes: tuple[float, ...]
    words: dict[str, float]


def words_of(text: Column) -> Column:
    """Words parted by ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def with_counts(docs: DataFrame) -> DataFrame:
    """``text`` without nulls, its ``words``, and how many characters of each class it has, in ``classes``."""
    # Without the small letters, what is left to count is short.
    listed = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("others", F.regexp_replace("text", "[a-z]+", ""))
    counts = [F.length("others") - F.length(F.regexp_replace("others", f"[{x}]+", "")) for x in CLASSES.values()]
    counted = listed.withColumn("counts", F.array(*counts))
    last = F.length("others") - F.aggregate("counts", F.lit(0), lambda a, x: a + x)
    classes = F.concat("counts", F.array(F.length("text") - F.length("others"), last))
    return counted.select("*", words_of(F.col("text")).alias("words"), classes.alias("classes")).drop("others", "counts")


def learn_references(docs: DataFrame, common_words: int = COMMON_WORDS, languages: int = LANGUAGES) -> list[Reference]:
    """Count characters and words of all texts of each ``lang``; rows without a language are left out.

    Common words are those of letters alone that occur most often in a language.  The driver gets their counts,
    ``common_words * languages`` for each language at most.
    """
    known = with_counts(docs.where("lang is not null").select("lang", "text"))
    size = len(CLASSES) + 2
    sums = [F.sum(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(size)]
    totals = known.groupBy("lang").agg(F.count("*").alias("texts"), *sums).orderBy(F.desc("texts"), "lang").limit(languages).collect()
    # Written once, for the common words of one language are looked up in all others.  What is no word of letters counts as null.
    word = F.when(F.col("word").rlike(r"^\p{L}+$"), F.col("word")).alias("word")
    counts = saved(known.where(F.col("lang").isin([r["lang"] for r in totals])).select("lang", F.explode("words").alias("word"))
                   .select("lang", word).groupBy("lang", "word").agg(F.count("*").alias("n")), "word-counts")
    words = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    common = (counts.where("word is not null").withColumn("place", place).where(F.col("place") <= common_words)
              .select("word").distinct())
    listed = counts.join(F.broadcast(common), "word").collect()
    return [Reference(r["lang"], tuple(r[f"c{i}"] / sum(r[f"c{j}"] for j in range(size)) for i in range(size)),
                      {w["word"]: w["n"] / words[r["lang"]] for w in listed if w["lang"] == r["lang"]}) for r in totals if r["lang"] in words]


def _doubled(windows: Column, width: int) -> Column:
    """Hashes of windows twice as long as those of ``width`` words."""
    left = lambda h: F.greatest(F.size(h) - width, F.lit(0))
    return _with(windows, lambda h: F.zip_with(F.slice(h, 1, left(h)), F.slice(h, width + 1, left(h)), lambda a, b: F.xxhash64(a, b)))


def repeated_words(hashes: Column, size: int = REPEATED_WINDOW) -> Column:
    """How many words lie in windows of ``size`` words that a text has twice or more, from a hash of each word.

    ``size`` is a power of two, 4 at least: windows double until they have it.
    """
    width = 1
    while 2 * width < size:
        hashes = _doubled(hashes, width)
        width *= 2
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        again = _with(placed, lambda p: F.transform(p, lambda x, i: F.when(
            same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1)), x["i"])))
        starts = F.sort_array(F.filter(again, lambda x: x.isNotNull()))
        return _with(starts, lambda s: total(F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(size)), F.lit(size)).cast("long"))))

    # A repeated window has more than half its size of repeated windows half as long, so most texts need no longer ones.
    return _with(hashes, lambda h: F.when(F.size(h) - F.size(F.array_distinct(h)) > size // 2, _with(_doubled(h, size // 2), covered))
                 .otherwise(F.lit(0).cast("long")))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` reads it."""
    return F.transform(F.array(value), then)[0]


def _log(x: Column) -> Column:
    return x * F.log2(x)


def _constant(q: float) -> float:
    return q * math.log2(q) if q > 0 else 0.0


def _distance(terms: Column) -> Column:
    """Jensen-Shannon distance of shares p from shares q, from the sum of p log p + q log q - (p + q) log (p + q) over all p > 0."""
    return F.sqrt(F.greatest(1 + terms / 2, F.lit(0.0)))


def _term(p: Column, q: float) -> Column:
    return F.when(p > 0, _log(p) + _constant(q) - _log(p + q)).otherwise(0.0)


def class_distance(reference: Reference) -> Column:
    """How far a text's ``classes`` of characters are from those of a language."""
    total = F.greatest(F.length("text"), F.lit(1))
    terms = [_term(F.get("classes", F.lit(i)) / total, q) for i, q in enumerate(reference.classes)]
    return _distance(sum(terms[1:], terms[0]))


def word_distance(reference: Reference, place: int) -> Column:
    """How far a text's ``common`` words are from those of a language; all other words are one more entry, ``other``."""
    met = F.aggregate("common", F.lit(0.0), lambda a, x: a + x["own"] + x["logs"][place] - _log(x["share"] + x["expected"][place]))
    return _distance(met + _term(F.col("other"), max(0.0, 1 - math.fsum(reference.words.values()))))


def _common(references: list[Reference]) -> Column:
    """An entry for each common word that a text has: its ``share`` p, ``own`` term p log p, and the shares ``expected`` in
    each language with their ``logs``.  Words are known by their hashes, in ``hashes``."""
    words = sorted({w for r in references for w in r.words})
    if not words:
        return F.expr("cast(array() as array<struct<share:double,own:double,expected:array<double>,logs:array<double>>>)")
    of = lambda f, w: F.array(*[F.lit(f(r.words.get(w, 0.0))) for r in references])
    known = F.create_map(*[x for w in words for x in (F.xxhash64(F.lit(w)), F.struct(of(float, w).alias("expected"), of(_constant, w).alias("logs")))])
    listed = F.sort_array(F.filter("hashes", lambda h: h.isin([F.xxhash64(F.lit(w)) for w in words])))
    # In order, a word's last place less that of the word before is its count.
    last = lambda s: F.filter(F.transform(s, lambda h, i: F.when(F.coalesce(F.get(s, i + 1) != h, F.lit(True)), F.struct((i + 1).alias("end"), h.alias("h")))),
                              lambda x: x.isNotNull())
    shares = _with(_with(listed, last), lambda ends: F.transform(ends, lambda x, i: F.struct(
        ((x["end"] - F.coalesce(F.get(ends, i - 1)["end"], F.lit(0))) / F.size("hashes")).alias("share"), known[x["h"]].alias("known"))))
    return F.transform(shares, lambda x: F.struct(x["share"].alias("share"), _log(x["share"]).alias("own"),
                                                  x["known"]["expected"].alias("expected"), x["known"]["logs"].alias("logs")))


def judge_quality(docs: DataFrame, references: list[Reference]) -> DataFrame:
    """Count what speaks against a text, and compare it with the languages in ``references``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, class_distance,
    word_distance, kept``, one row per input row.  ``n_dup_lines`` counts lines with a word that equal an earlier one;
    ``n_repeat_words`` the words in windows of eight that the text has twice or more.  A text fails by these alone if it has fewer
    than 20 words or more than 30 % of them repeat.  Any other is kept if its characters and its common words are both near
    enough to some language.  How near depends on its length, and below 50 words only the characters count.  Without references
    every such text is kept.  A null text is empty and fails.  Rows with the same id are judged one by one.  Other columns
    are ignored.
    """
    counted = with_counts(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    sized = counted.select(
        "doc_id", "text", "classes", F.size("words").cast("long").alias("n_words"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        (F.length("text") - F.get("classes", F.lit(list(CLASSES).index("spaces")))).cast("long").alias("word_chars"),
        F.get("classes", F.lit(list(CLASSES).index("symbols"))).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    ruled = sized.select("*", repeated_words(F.col("hashes")).alias("n_repeat_words")).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    listed = ruled.withColumn("common", _common(references))
    far = listed.withColumn("other", F.greatest(1 - F.aggregate("common", F.lit(0.0), lambda a, x: a + x["share"]), F.lit(0.0)))
    distances = [F.struct(word_distance(r, i).alias("word"), class_distance(r).alias("class")) for i, r in enumerate(references)]
    nearest = F.array_min(F.array(*distances)) if references else F.expr("named_struct('word', 0D, 'class', 0D)")
    chance = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    near = ((F.col("nearest.class") <= CLASS_DISTANCE + CLASS_CHANCE * chance)
            & ((F.col("n_words") < MIN_WORDS_FOR_HISTOGRAM) | (F.col("nearest.word") <= WORD_DISTANCE + WORD_CHANCE * chance)))
    return far.withColumn("nearest", nearest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("nearest.class").alias("class_distance"), F.col("nearest.word").alias("word_distance"),
        (~F.col("base_failed") & F.coalesce(near, F.lit(False))).alias("kept"))
