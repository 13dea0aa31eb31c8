"""Find what repeats across a corpus by packed messages between blocks of documents.

Documents are dealt into blocks of a few hundred.  A block sends each of its
64-bit keys to the key's bucket, packed into one binary value per bucket, and
gets back those that occur at least twice in the corpus.  A block sends a key at
most twice however often it holds it, so a passage that a third of all documents
share costs one entry per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.llm.hashing import contained, run_starts

ROWS_PER_BLOCK = 512
MESSAGE = "bucket int, block long, keys binary"
REPLY = "block long, keys binary"


def in_blocks(docs: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``doc_id`` and ``text`` with the number of the document's block."""
    blocks = max(1, -(-docs.count() // rows_per_block))
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", "text")


def bucket_count(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed(block: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """One message per bucket with the block's keys; what occurs twice or more is sent twice."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), bool)
    keep[2:] = keys[2:] != keys[:-2]
    keys = keys[keep]
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    keys, bucket = keys[order], bucket[order]
    used, first = np.unique(bucket, return_index=True)
    parts = np.split(keys, first[1:]) if len(keys) else []
    return pa.table({"bucket": pa.array(used, pa.int32()),
                     "block": pa.array(np.full(len(used), block, np.int64)),
                     "keys": pa.array([p.tobytes() for p in parts], pa.binary())})


def unpacked(table: pa.Table) -> np.ndarray:
    """All keys of a table of messages, sorted."""
    return np.sort(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64))


def _repeated(table: pa.Table) -> pa.Table:
    blocks, values = table["block"].to_numpy(), table["keys"].to_pylist()
    keys = np.frombuffer(b"".join(values), np.uint64)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    twice = twice[run_starts(twice)]
    out_blocks, out_keys = [], []
    for block, value in zip(blocks, values, strict=True):
        own = np.frombuffer(value, np.uint64)
        own = own[contained(own, twice)]
        if len(own):
            out_blocks.append(block)
            out_keys.append(np.unique(own).tobytes())
    return pa.table({"block": pa.array(out_blocks, pa.int64()), "keys": pa.array(out_keys, pa.binary())})


def repeated_keys(messages: DataFrame) -> DataFrame:
    """For each block, its keys that occur at least twice in all messages."""
    return messages.groupBy("bucket").applyInArrow(_repeated, REPLY)


def ask(blocks: DataFrame, keys_of: Callable[[pa.Table, np.ndarray], np.ndarray], buckets: int,
        known: DataFrame | None = None) -> DataFrame:
    """Send the keys that ``keys_of`` finds in each block and return those that repeat.

    ``known`` holds the reply to an earlier question; ``keys_of`` gets the
    block's part of it.
    """
    def first(table: pa.Table) -> pa.Table:
        return packed(table["block"][0].as_py(), keys_of(table, np.zeros(0, np.uint64)), buckets)

    def later(table: pa.Table, reply: pa.Table) -> pa.Table:
        if not table.num_rows or not reply.num_rows:
            return packed(0, np.zeros(0, np.uint64), buckets)
        return packed(table["block"][0].as_py(), keys_of(table, unpacked(reply)), buckets)

    if known is None:
        sent = blocks.groupBy("block").applyInArrow(first, MESSAGE)
    else:
        sent = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(later, MESSAGE)
    return repeated_keys(sent)
