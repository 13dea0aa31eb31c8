"""Group near-duplicate documents by DartMinHash signatures, banded joins and exact checks.

A document is a weighted set of shingles.  Each unit of a shingle's weight is a region into
which darts are thrown at times that depend on the shingle alone.  A document keeps
the earliest dart of every coordinate; two documents agree there with the probability of their weighted
Jaccard similarity.  The time is stopped once every coordinate has a dart, so a long document looks at
few darts for each shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwell.llm import hashing
from trendwell.llm.graphs import components
from trendwell.llm.tables import map_texts, only, saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
#: How many members of each group all others are compared with at first.
CENTRES = 2


def weighted_shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The regions of each text, sorted, with their text number; and a hash of each text's words.

    A shingle that occurs n times has n regions of weight one.  A text with fewer words than a
    shingle is one shingle; one without words has none.
    """
    starts, ends, text = hashing.words_of(data, offsets, hashing.LETTERS)
    words = hashing.spans(hashing.running(hashing.BYTE_VALUES[hashing.LOWERED[data]]), starts, ends)
    sums = hashing.running(words)
    edges = np.searchsorted(text, np.arange(len(offsets)))
    whole = hashing.spans(sums, edges[:-1], edges[1:])
    keys = hashing.windows(sums, size)
    within = text[:len(keys)] == text[size - 1:] if len(keys) else np.zeros(0, bool)
    short = np.flatnonzero((np.diff(edges) > 0) & (np.diff(edges) < size))
    keys = np.concatenate((keys[within], whole[short]))
    owner = np.concatenate((text[:len(within)][within], short))
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.flatnonzero(hashing.run_starts(keys) | hashing.run_starts(owner))
    nth = np.arange(len(keys)) - np.repeat(new, np.diff(np.append(new, len(keys))))
    keys = np.where(nth > 0, hashing.mix(keys + nth.astype(np.uint64) * np.uint64(hashing.BASE)), keys)
    order = np.lexsort((keys, owner))
    return keys[order], owner[order], whole


def dart_signatures(keys: np.ndarray, owner: np.ndarray, texts: int, size: int) -> np.ndarray:
    """For each text, the earliest dart in each of ``size`` coordinates; zeros for a text without regions."""
    weight = np.bincount(owner, minlength=texts)
    until = size * (np.log(size) + 2) / np.maximum(weight, 1)
    signature = np.zeros((texts, size), np.uint64)
    open_texts = weight > 0
    while open_texts.any():
        mine = open_texts[owner]
        key, at = keys[mine], owner[mine]
        time, thrown = np.zeros(len(key)), []
        step = 0
        while len(key):
            step += 1
            dart = hashing.mix(key + np.uint64(step * 0xD1342543DE82EF95 % 2**64))
            time = time - np.log((dart >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)
            alive = time <= until[at]
            key, at, time, dart = key[alive], at[alive], time[alive], dart[alive]
            thrown.append((at, time, dart))
        at, time, dart = (np.concatenate(x) for x in zip(*thrown, strict=True))
        dart = hashing.mix(dart + np.uint64(1))
        place = at * size + (dart % np.uint64(size)).astype(np.int64)
        earliest = np.full(texts * size, np.inf)
        np.minimum.at(earliest, place, time)
        first = time == earliest[place]
        signature.reshape(-1)[place[first]] = dart[first]
        # Darts that come later change nothing, so a text with an empty coordinate may just wait longer.
        open_texts &= np.isinf(earliest.reshape(texts, size)).any(1)
        until = np.where(open_texts, until * 2, until)
    return signature


def _signed(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in hashing.text_chunks(batch["text"]):
                keys, owner, whole = weighted_shingles(data, offsets)
                count = len(offsets) - 1
                darts = dart_signatures(keys, owner, count, BANDS * ROWS).reshape(count, BANDS, ROWS)
                bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (count, 1))
                for row in range(ROWS):
                    bands = hashing.mix(bands * np.uint64(hashing.BASE) + darts[:, :, row])
                some = np.bincount(owner, minlength=count) > 0
                lists = pa.ListArray.from_arrays(pa.array(np.arange(some.sum() + 1) * BANDS, pa.int32()), pa.array(bands[some].reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, count).filter(pa.array(some)), pa.array(whole[some].view(np.int64)), lists],
                                                 names=["doc_id", "wording", "bands"])

    return map_texts(docs.select("doc_id", "text"), sign, "doc_id long, wording long, bands array<long>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in hashing.text_chunks(batch["text"]):
                keys, owner, _ = weighted_shingles(data, offsets)
                cuts = np.searchsorted(owner, np.arange(1, len(offsets) - 1))
                yield pa.RecordBatch.from_arrays([batch["node"].slice(first, len(offsets) - 1), pa.array([x.tobytes() for x in np.split(keys, cuts)], pa.binary())],
                                                 names=["node", "shingles"])

    return map_texts(docs.select("node", "text"), collect, "node long, shingles binary")


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose weighted Jaccard similarity, counted exactly, reaches ``similarity``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["one"], batch["other"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, other))
                common = int(hashing.contained(x, y).sum())
                keep.append(common >= similarity * (len(x) + len(y) - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
                 .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a"))
    return map_texts(with_sets.select("a", "b", "one", "other"), check, "a long, b long")


def _shared_rare_shingles(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of different ``label`` that can still be alike, by the rarest shingle they share.

    Sort the shingles of every text by how many texts have them.  If the first one that two texts share comes
    late in either, what follows it is too little for ``similarity``; no alike pair is left out.  So texts
    that have only the common part of a large group meet none of its members.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                values = [np.frombuffer(v.as_buffer(), np.int64) for v in part["shingles"]]
                sizes = np.array([len(v) for v in values])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values)), pa.array(np.repeat(part["node"].to_numpy(), sizes)),
                                                  pa.array(np.repeat(sizes, sizes))], names=["shingle", "node", "size"])

    share = similarity / (1 + similarity)
    listed = saved(map_texts(sets.join(nodes, "node", "left_semi"), spread, "shingle long, node long, size long"), "spread")
    counts = listed.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    by_text = Window.partitionBy("node")
    # Shingles that no other text has come first, so their number is where the shared ones start.
    at = F.col("size") - F.count("*").over(by_text) + F.row_number().over(by_text.orderBy("texts", "shingle")) - 1
    early = (listed.join(counts, "shingle").withColumn("left", F.col("size") - at)
             .where(F.col("left") >= similarity * F.col("size") - 1e-6).select("shingle", "node", "size", "left"))
    early = saved(early.join(nodes, "node"), "rare-shingles")

    # Of the texts with a shingle, the largest class is only looked up, never compared with itself.
    classes = early.groupBy("shingle", "label").agg(F.count("*").alias("n"))
    largest = (classes.groupBy("shingle").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("classes"))
               .where("classes > 1").select("shingle", "largest"))
    step = lambda size: F.floor(F.log(size) * 20)
    most = F.least(F.col("left") / share - F.col("size"), F.col("size") / similarity) + 1e-6
    asking = (early.join(largest, "shingle").where("label <> largest").withColumn("most", most)
              .where(F.col("most") >= similarity * F.col("size") - 1e-6)
              .select("shingle", F.col("node").alias("a"), F.col("label").alias("of_a"), F.col("size").alias("size_a"), "most",
                      F.explode(F.sequence(step(similarity * F.col("size") - 1e-6), step(F.col("most")))).alias("step")))
    asked = early.withColumn("step", step(F.col("size")))
    return (asking.join(asked, ["shingle", "step"])
            .where((F.col("of_a") != F.col("label")) & (F.col("size") <= F.col("most"))
                   & (F.col("left") >= share * (F.col("size") + F.col("size_a")) - 1e-6))
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Give every document the class of those it is linked with: ``doc_id, class_id``.

    Documents are linked if their five-word shingles, counted as often as they occur, have a
    weighted Jaccard similarity of at least ``similarity``; a class is what links connect, and its id is the
    smallest ``doc_id`` in it.  At a similarity of 0.8, a pair shares a band with a probability of 0.9996.

    Words are compared without regard to ASCII case and punctuation.  Equal wordings are taken together
    first.  In each group that shares a band, all members are compared with the one that has most others in its
    groups, then those not alike with the next such one.  Members of groups that this leaves with uncompared
    pairs of different classes are compared across classes wherever their rarest shared shingle allows the similarity: no
    pair that shares a band is left out, and groups of copies never meet in all pairs.

    There is one row per input row.  A text without words, null included, is a class of its own.  Rows with
    the same ``doc_id`` are in one class if their texts are.  Other columns are ignored.
    """
    signed = saved(_signed(docs), "signatures")
    wordings = signed.groupBy("wording").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    entries = wordings.select("node", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    groups = entries.join(shared, "band")
    # The original of many copies shares more bands with them than they do with each other, so it goes first.
    company = groups.groupBy("node").agg(F.sum("n").alias("company"))
    groups = saved(groups.join(company, "node").select("band", "node", "company", F.col("node").alias("label")), "groups")
    texts = only(docs.select(F.col("doc_id").alias("node"), "text"), groups, "node")
    sets = saved(_shingle_sets(texts), "shingles")

    links, waiting, firsts = None, groups, []
    for number in range(CENTRES):
        centres = waiting.groupBy("band").agg(F.max_by(F.struct(F.col("node").alias("a"), F.col("label").alias("centre")),
                                                       F.struct("company", -F.col("node"))).alias("first")).select("band", "first.*")
        firsts.append(centres.select("band", F.col("a").alias("node"), F.lit(number).alias("number")))
        apart = waiting.join(centres, "band").where("label <> centre")
        pairs = apart.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
        new = _alike(pairs, sets, similarity)
        links = saved(new if links is None else links.union(new), "alike")
        labels = components(links)
        groups = _relabelled(groups, labels)
        now = groups.select("band", "node", "label")
        centre_now = centres.join(now.withColumnRenamed("node", "a"), ["band", "a"]).select("band", F.col("label").alias("centre"))
        waiting = saved(now.join(apart.select("band", "node", "company"), ["band", "node"]).join(centre_now, "band")
                        .where("label <> centre").drop("centre"), "waiting")
    left = saved(groups.join(_unfinished(groups, firsts), "band", "left_semi").select("node", "label").distinct(), "left")
    links = saved(links.union(_alike(_shared_rare_shingles(left, sets, similarity), sets, similarity)), "alike")
    labels = components(links)
    classes = (signed.select("doc_id", "wording").join(wordings.select("wording", "node"), "wording")
               .join(labels, "node", "left").select("doc_id", F.coalesce("label", "node").alias("class_id"))
               .groupBy("doc_id").agg(F.min("class_id").alias("class_id")))
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def _unfinished(groups: DataFrame, firsts: list[DataFrame]) -> DataFrame:
    """The ``band`` of every group in which two members of different classes have not been compared.

    The first centre was compared with all members outside its class, the next with those outside both classes, and so
    on.  If these are all pairs across classes, as in any group of two or three classes of one, nothing is left to ask.
    """
    classes = groups.groupBy("band", "label").agg(F.count("*").alias("n"))
    centres = reduce(DataFrame.union, firsts).join(groups.select("band", "node", "label"), ["band", "node"])
    order = centres.groupBy("band").agg(F.sort_array(F.collect_list(F.struct("number", "label")))["label"].alias("labels"))
    compared = [F.when(~F.array_contains(F.slice("labels", 1, i), F.col("label")), F.col("n")).otherwise(0) for i in range(1, len(firsts) + 1)]
    # A group that was finished early has fewer centres than there are steps.
    compared = [F.when(F.size("labels") >= i, x).otherwise(0) for i, x in enumerate(compared, 1)]
    return (classes.join(order, "band").groupBy("band")
            .agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("within"), F.sum(sum(compared[1:], compared[0])).alias("compared"))
            .where((F.col("all") * F.col("all") - F.col("within")) / 2 > F.col("compared")).select("band"))


def _relabelled(groups: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.withColumnRenamed("label", "new")
    return saved(groups.join(known, "node", "left").withColumn("label", F.coalesce("new", "label")).drop("new"), "groups")
