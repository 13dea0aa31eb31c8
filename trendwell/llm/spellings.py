"""Group the spellings of words: find words one letter apart through pairs of trie nodes.

Every beginning of a word is a node of a trie, every ending a node of a trie of reversed words, and
both tries have numbered nodes.  A word is a row of node pairs: a beginning with the ending that follows
at once, or with the ending behind one skipped letter.  Two words that share a skipping pair differ in that
letter alone; if one has the pair without the skip, the other has a letter more.  So an exact
search is a grouping by two numbers.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwell.llm.contamination import CAPITALS, SMALL
from trendwell.llm.tables import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_CHARACTERS, MIN_COUNT = 5, 3
#: A word has a form if the form occurs this many times as often.
RATIO = 2
#: About as many words are numbered by one task.
RANGE_WORDS = 10_000
#: How a pair of nodes is made: without a skip, with one, and with the last of equal letters in a row skipped.
WHOLE, SKIPPED, DROPPED = 0, 1, 2


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in the texts, with A-Z lower-cased; none for null."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    ascii_only = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", CAPITALS, SMALL)).alias("word"))


def _common(one: str, other: str) -> int:
    """How many letters two words begin with alike."""
    size = min(len(one), len(other))
    if one[:size] == other[:size]:
        return size
    return next(i for i in range(size) if one[i] != other[i])


ROOT = ("", [0])


def trie_nodes(words: Iterable[str], free: int, below: tuple[str, list[int]] = ROOT, above: tuple[str, list[int]] = ROOT) -> list[list[int]]:
    """The nodes of all beginnings of each word, the empty one first; ``words`` are in order.

    New nodes are numbered from ``free``.  ``below`` and ``above`` are words before and after these with
    nodes that are numbered already; what begins like them has their nodes.
    """
    last, path = below
    found = []
    for word in words:
        path = path[:_common(last, word) + 1]
        path = path + above[1][len(path):_common(above[0], word) + 1]
        new = len(word) + 1 - len(path)
        path = path + list(range(free, free + new))
        free += new
        found.append(path)
        last = word
    return found


def _in_ranges(words: DataFrame, backward: bool, range_words: int) -> tuple[DataFrame, list[str], list[list[int]]]:
    """``words`` with ``part``, the number of a range of the sorted words, and the words where ranges begin with their nodes.

    Any node that two ranges share is a beginning of the word between them, so these few words number all
    that ranges have in common.
    """
    column = F.reverse("word") if backward else F.col("word")
    chosen = words.where(F.pmod(F.xxhash64("word", F.lit(int(backward))), F.lit(range_words)) == 0).select(column.alias("word"))
    fences = sorted(r["word"] for r in chosen.collect())
    shared = words.sparkSession.sparkContext.broadcast(fences)

    @F.pandas_udf("int")
    def part(values: pd.Series) -> pd.Series:
        return values.map(lambda x: bisect_right(shared.value, x)).astype("int32")

    return words.withColumn("part", part(column)), fences, trie_nodes(fences, 1)


def _number(part: int, words: list[str], fences: list[str], nodes: list[list[int]]) -> list[list[int]]:
    below = (fences[part - 1], nodes[part - 1]) if part else ROOT
    above = (fences[part], nodes[part]) if part < len(fences) else ROOT
    return trie_nodes(words, (part + 1) << 32, below, above)


def with_beginnings(words: DataFrame, range_words: int = RANGE_WORDS) -> DataFrame:
    """``word, n`` with ``id``, in the order of the words, and ``nodes``, the trie nodes of its beginnings."""
    dealt, fences, known = _in_ranges(words, False, range_words)
    shared = words.sparkSession.sparkContext.broadcast((fences, known))

    def number(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        table = table.sort_by("word")
        listed = table["word"].to_pylist()
        return pa.table({"word": table["word"], "n": table["n"], "id": pa.array(np.arange(len(listed)) + (part << 32)),
                         "nodes": pa.array(_number(part, listed, *shared.value), pa.list_(pa.int64()))})

    return dealt.groupBy("part").applyInArrow(number, "word string, n long, id long, nodes array<long>")


def node_pairs(words: DataFrame, range_words: int = RANGE_WORDS) -> DataFrame:
    """All pairs of a beginning's and an ending's node: ``beginning, ending, kind, id, n``."""
    dealt, fences, known = _in_ranges(words, True, range_words)
    shared = words.sparkSession.sparkContext.broadcast((fences, known))

    def pair(table: pa.Table) -> pa.Table:
        rows = sorted(zip((x[::-1] for x in table["word"].to_pylist()), table["nodes"].to_pylist(), strict=True), key=lambda r: r[0])
        order = np.array(sorted(range(len(rows)), key=lambda i, w=table["word"].to_pylist(): w[i][::-1]))
        endings = _number(table["part"][0].as_py(), [r[0] for r in rows], *shared.value)
        begin, end, kind = [], [], []
        for (backward, nodes), back in zip(rows, endings, strict=True):
            back = back[::-1]
            word = backward[::-1]
            begin += nodes + nodes[:-1]
            end += back + back[1:]
            kind += [WHOLE] * len(nodes) + [SKIPPED if x == y else DROPPED for x, y in zip(word, word[1:] + "\0", strict=True)]
        sizes = np.array([2 * len(r[1]) - 1 for r in rows])
        return pa.table({"beginning": pa.array(begin, pa.int64()), "ending": pa.array(end, pa.int64()), "kind": pa.array(kind, pa.int8()),
                         "id": np.repeat(table["id"].to_numpy()[order], sizes), "n": np.repeat(table["n"].to_numpy()[order], sizes)})

    return dealt.groupBy("part").applyInArrow(pair, "beginning long, ending long, kind byte, id long, n long")


def near_words(pairs: DataFrame) -> DataFrame:
    """``id, n_near, best`` for every word with near ones; ``best`` has the ``n`` and the ``-id`` of the most frequent.

    No pair of words is found twice: words of equal length share one skipping pair, and of equal letters in a row only the
    last counts as dropped.  Every word looks at sums and maxima of its groups, so words are never joined with words.
    """
    skips = F.col("kind") != WHOLE
    pairs = pairs.withColumn("me", F.struct("n", (-F.col("id")).alias("minus_id")))
    ordered = Window.partitionBy("beginning", "ending").orderBy(skips.desc(), F.desc("me"))
    group = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of = lambda condition: F.when(condition, F.col("me"))
    seen = pairs.select(
        "id", "kind", F.count(F.when(skips, 1)).over(group).alias("n_skips"), F.count(F.when(F.col("kind") == DROPPED, 1)).over(group).alias("n_dropped"),
        F.max(of(~skips)).over(group).alias("whole"), F.max(of(F.col("kind") == DROPPED)).over(group).alias("dropped"),
        F.when(F.row_number().over(ordered) == 1, F.lead(of(skips)).over(ordered)).otherwise(F.first("me").over(group)).alias("other"))
    shorter = (F.col("kind") == DROPPED) & F.col("whole").isNotNull()
    found = seen.select(
        "id", F.when(skips, F.col("n_skips") - 1 + shorter.cast("int")).otherwise(F.col("n_dropped")).alias("near"),
        F.when(skips, F.greatest(F.when(F.col("n_skips") > 1, F.col("other")), F.when(shorter, F.col("whole")))).otherwise(F.col("dropped")).alias("best"))
    return found.where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``id, root``: where one gets from ``id`` by following ``form`` to the end, in steps that double each time.

    Forms are ever more frequent, so there is no circle and few steps.
    """
    ways = saved(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        ahead = ways.select(F.col("id").alias("root"), F.col("root").alias("ahead"))
        further = saved(ways.join(ahead, "root", "left").select("id", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "forms")
        ways = further.select("id", "root")
        if further.where("moved").isEmpty():
            return ways


def group_spellings(words: DataFrame, min_characters: int = MIN_CHARACTERS, min_count: int = MIN_COUNT, ratio: int = RATIO,
                    range_words: int = RANGE_WORDS) -> DataFrame:
    """Give every word the more frequent word that it is probably a misspelling of.

    ``words`` has a row for each occurrence of a ``word``.  Those with ``min_characters`` code points and ``min_count`` occurrences
    count.  Words are near if one inserted, deleted or replaced code point tells them apart.  A word's form is its near word with most
    occurrences, the first in code-point order among equals, if it has ``ratio`` times as many; its root is reached by following forms.

    Returns ``word, form, root, n, n_near, form_n``: a row per word, with a null form if it has none, and itself as root then.
    Null words are left out; an empty table gives no rows.  Other columns are ignored.
    """
    counted = (words.select(F.col("word").cast("string").alias("word")).where(F.length("word") >= min_characters)
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    numbered = saved(with_beginnings(saved(counted, "words"), range_words), "beginnings")
    near = near_words(node_pairs(numbered, range_words))
    listed = saved(numbered.select("id", "word", "n").join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best.n") >= ratio * F.col("n"), F.struct((-F.col("best.minus_id")).alias("id"), F.col("best.n").alias("n"))).alias("form")), "near-words")
    formed = listed.where("form is not null").select("id", F.col("form.id").alias("form"))
    names = lambda key, name: listed.select(F.col("id").alias(key), F.col("word").alias(name))
    named = (formed.join(last_forms(formed), "id").join(names("form", "form_word"), "form").join(names("root", "root_word"), "root")
             .select("id", "form_word", "root_word"))
    return listed.join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n"))
