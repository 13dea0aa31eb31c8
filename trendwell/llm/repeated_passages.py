"""Remove passages that occur more than once, found by doubling the length of repeated windows.

Short windows are counted first.  Those found once only are given up; a window
around each of the others, twice as long, is counted next, and so on up to
the wanted length.  A long window cannot repeat unless the shorter ones in it do, so
each level reads less than the one before.  At the shortest length it suffices to
count one window of each stretch of the wanted length, chosen by its content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendwell.llm import blocks, hashing

WINDOW_WORDS = 35


class Passages:
    """Word windows of one run of texts: which may repeat, judged level by level."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int):
        self.size, self.half, self.short = size, -(-size // 2), -(-size // 4)
        self.starts, self.ends, self.text = hashing.words_of(data, offsets, hashing.SPACED)
        self.count = len(self.starts)
        self.sums = hashing.running(hashing.spans(hashing.running(hashing.BYTE_VALUES[data]), self.starts, self.ends))
        full = max(0, self.count - size + 1)
        #: Windows of the wanted length that lie within one text, by their first word.
        self.windows = np.flatnonzero(self.text[:full] == self.text[size - 1:]) if full else np.zeros(0, np.int64)
        grams = hashing.windows(self.sums, self.short)
        self.grams = grams
        self.anchor = hashing.anchors(grams, size - self.short + 1)[self.windows] if full else self.windows

    def short_keys(self) -> np.ndarray:
        return self.grams[np.unique(self.anchor)]

    def middles(self) -> np.ndarray:
        """For each window, the start of the window half as long that lies in it around its anchor."""
        right = self.anchor - self.windows <= self.size - self.half
        return np.where(right, self.anchor, self.anchor + self.short - self.half)

    def half_keys(self, known: np.ndarray) -> np.ndarray:
        alive = hashing.contained(self.grams[self.anchor], known)
        return hashing.windows(self.sums, self.half)[np.unique(self.middles()[alive])]

    def full_keys(self, known: np.ndarray) -> np.ndarray:
        alive = hashing.contained(hashing.windows(self.sums, self.half)[self.middles()], known)
        return hashing.windows(self.sums, self.size)[self.windows[alive]]

    def removed(self, known: np.ndarray) -> np.ndarray:
        repeated = self.windows[hashing.contained(hashing.windows(self.sums, self.size)[self.windows], known)]
        return hashing.covered(repeated, repeated + self.size, self.count)


def _passages(table: pa.Table, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, Passages]]:
    for first, data, offsets in hashing.text_chunks(table["text"]):
        yield first, data, offsets, Passages(data, offsets, size)


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS,
                             rows_per_block: int = blocks.ROWS_PER_BLOCK) -> DataFrame:
    """Take out every word that lies in a window of words found anywhere else.

    Words are parted by ASCII white space and compared byte by byte.  Every
    occurrence goes, the first included; windows may overlap, also within one
    document, and are judged on the input.

    Returns ``doc_id, kept_text, n_words, n_removed, kept_sha256``, one row per
    input row.  ``kept_text`` is the remaining words joined by one space.  A null or
    empty text has no words and gives an empty ``kept_text``; a text shorter
    than the window is kept whole; repeated rows count as separate documents, so
    their long texts go.  Other columns are ignored.
    """
    if window_words < 4:
        raise ValueError("a window takes four words at least")
    size = window_words
    grouped = blocks.in_blocks(docs, rows_per_block)
    buckets = blocks.bucket_count(docs)

    def keys(method: Callable[[Passages, np.ndarray], np.ndarray]) -> Callable[[pa.Table, np.ndarray], np.ndarray]:
        return lambda table, known: np.concatenate(
            [np.zeros(0, np.uint64), *(method(p, known) for *_, p in _passages(table, size))])

    def cut(table: pa.Table, reply: pa.Table) -> pa.Table:
        known = blocks.unpacked(reply)
        kept, n_words, n_removed, digests = [], [], [], []
        for _, data, offsets, p in _passages(table, size):
            gone = p.removed(known)
            edges = np.searchsorted(p.text, np.arange(len(offsets)))
            totals = np.concatenate(([0], np.cumsum(gone)))[edges]
            raw = data.tobytes()
            for i in range(len(offsets) - 1):
                words = raw[offsets[i]:offsets[i + 1]].split()
                if totals[i + 1] > totals[i]:
                    words = compress(words, (~gone[edges[i]:edges[i + 1]]).tolist())
                text = b" ".join(words)
                kept.append(text)
                digests.append(hashlib.sha256(text).hexdigest())
            n_words.append(np.diff(edges))
            n_removed.append(np.diff(totals))
        joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        return pa.table({"doc_id": table["doc_id"], "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": joined(n_words), "n_removed": joined(n_removed),
                         "kept_sha256": pa.array(digests, pa.string())})

    known = blocks.ask(grouped, keys(lambda p, _: p.short_keys()), buckets)
    known = blocks.ask(grouped, keys(Passages.half_keys), buckets, known)
    known = blocks.ask(grouped, keys(Passages.full_keys), buckets, known)
    return grouped.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        cut, "doc_id long, kept_text string, n_words long, n_removed long, kept_sha256 string")
