"""Nearest vectors by multi-index hashing.

Vectors get binary codes: the signs after a rotation that is learned so that the signs lose
little.  A code is cut into substrings, and each block of the index lists its vectors by
every substring's value.  Codes within a radius must be close in some substring,
so looking up the values near the query's finds all of them; their vectors are then
compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUBSTRING_BITS = 8
SAMPLE_ROWS = 10_000
INDEX_BLOCK = 65_536
QUERY_BLOCK = 2_048


@dataclass(frozen=True)
class BinaryCodes:
    """A learned hash of vectors: ``centre``, ``rotation`` and the radius that holds most neighbours."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as bytes, one row per vector."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` in double precision, of vectors that have a direction."""
    listed = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return listed.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def learn_codes(vectors: DataFrame, k: int, sample_rows: int = SAMPLE_ROWS, recall: float = 0.98, rounds: int = 30) -> BinaryCodes | None:
    """Fit the rotation on about ``sample_rows`` vectors, chosen by a hash of their ids.

    The radius is the one within which the share ``recall`` of the sample's ``k`` nearest
    neighbours lie.  In all the data neighbours are nearer, so it errs to the safe side.
    """
    total = vectors.count()
    if not total:
        return None
    grain = 1_000_000
    chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(grain)) < -(-grain * sample_rows // total))
    rows = [r["vector"] for r in chosen.select("vector").collect()] or [r["vector"] for r in vectors.select("vector").take(1)]
    size = np.bincount([len(r) for r in rows]).argmax()
    sample = np.unique(_unit(np.array([r for r in rows if len(r) == size])), axis=0)
    centre = sample.mean(0)
    moved = sample - centre
    random = np.random.default_rng(7)
    rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(moved @ rotation).T @ moved)
        rotation = (left @ right).T
    codes = BinaryCodes(centre, rotation, 0)
    bits = codes.encode(sample)
    asked = random.permutation(len(sample))[:500]
    near = sample[asked] @ sample.T
    near[np.arange(len(asked)), asked] = -2
    best = np.argsort(-near, axis=1)[:, :min(k, len(sample) - 1)]
    apart = np.bitwise_count(bits[asked][:, None] ^ bits[best]).sum(2)
    return BinaryCodes(centre, rotation, int(np.quantile(apart, recall, method="higher")) if apart.size else int(size))


class MultiIndex:
    """The inverted lists of one block of codes, one list for every value of every substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.first = np.array([np.searchsorted(codes[o, j], np.arange(257)) for j, o in enumerate(self.order)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All codes that differ from ``code`` in at most ``radius`` bits."""
        parts = len(code)
        met = np.zeros(len(self.codes), bool)
        for j in range(parts):
            # If the first substrings differ by more than this, and the others by this or more, the sum exceeds the radius.
            reach = radius // parts - (j > radius % parts)
            if reach >= 0:
                for value in np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ code[j]) <= reach):
                    met[self.order[j][self.first[j, value]:self.first[j, value + 1]]] = True
        found = np.flatnonzero(met)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1) <= radius]


def nearest(vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
            sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query among all others.

    ``is_query`` is a condition on ``id``.  Returns ``query_id, rank, vec_id, score``; rank 1 is the
    nearest, ties go to the smaller id, and ``score`` is the cosine of the given vectors in double
    precision.  A query with fewer than ``k`` vectors within the learned radius is compared with all.
    Vectors that are null, zero, or hold a null or a number that is not finite take no part,
    nor do those of another length than most.  Repeated ids are separate vectors, but none is its own
    neighbour.  An empty table gives no rows.
    """
    listed = usable(vectors, id_column, vector_column)
    model = learn_codes(listed, k, sample_rows)
    schema = "query_id long, vec_id long, score double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    listed = listed.where(F.size("vector") == len(model.centre))
    # Of equal vectors only the smallest ids can be among the nearest.
    few = listed.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    index_blocks = max(1, -(-listed.count() // INDEX_BLOCK))
    queries = listed.where(is_query)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    deal = lambda blocks, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    index = few.select("id", "vector", deal(index_blocks, 1).alias("part"), every(query_blocks).alias("asked"))
    asked = queries.select("id", "vector", deal(query_blocks, 2).alias("asked"), every(index_blocks).alias("part"))
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            codes = shared.value
            rows, ids = matrix(left), left["id"].to_numpy()
            norms = np.sqrt((rows * rows).sum(1))
            lists = MultiIndex(codes.encode(_unit(rows)))
            wanted = matrix(right)
            for query, vector, code in zip(right["id"].to_numpy(), wanted, codes.encode(_unit(wanted)), strict=True):
                found = lists.within(code, codes.radius)
                found = found[ids[found] != query]
                if len(found) < k:
                    found = np.flatnonzero(ids != query)
                score = (rows[found] * vector).sum(1) / (norms[found] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[found], -score))[:k]
                out.append((np.full(len(best), query), ids[found][best], score[best]))
        query, ids, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 3
        return pa.table({"query_id": query, "vec_id": ids, "score": score.astype(float)})

    found = index.groupBy("part", "asked").cogroup(asked.groupBy("part", "asked")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
