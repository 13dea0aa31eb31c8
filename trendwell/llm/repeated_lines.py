"""Delete runs of lines that an earlier document or place has already, found by winnowing.

Of every few consecutive lines, the one with the least hash is a fingerprint, so any
repeated run of that many lines has a common fingerprint.  Only where a fingerprint occurs
again are the lines around it compared, to the left and to the right; overlapping
matches add up to the whole repeated run.  Runs of fewer lines have fingerprints too if they
are long, so a repeated paragraph is found even if it is one line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.llm import hashing
from trendwell.llm.tables import map_texts, saved, small

RUN_LINES = 3
RUN_WORDS = 50
LINE_BYTES = np.array([b != 10 for b in range(256)])


def fingerprints(docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """A row for each fingerprint with the runs that chose it: of ``run_lines`` lines, or fewer with ``run_words`` words.

    Returns ``fingerprint, doc_id, text_id, runs``; ``text_id`` is a hash of the text, and a run has the hash of its lines and
    the numbers of its first and last line.  Empty lines are passed over.  White space parts words.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in hashing.text_chunks(batch["text"]):
                starts, ends, text = hashing.words_of(data, offsets, LINE_BYTES)
                breaks = np.concatenate(([0], np.cumsum(data == 10)))
                number = breaks[starts] - breaks[offsets[text]]
                lines = hashing.spans(hashing.running(hashing.BYTE_VALUES[data]), starts, ends)
                words = np.searchsorted(hashing.words_of(data, offsets, hashing.SPACED)[0], np.append(starts, len(data)))
                found = []
                for size in range(1, min(run_lines, len(starts)) + 1):
                    counts = text[:len(text) - size + 1] == text[size - 1:]
                    if size < run_lines:
                        counts &= words[size:] - words[:-size] >= run_words
                    runs = np.flatnonzero(counts)
                    found.append((hashing.anchors(lines, size)[runs], hashing.windows(hashing.running(lines), size)[runs], runs, runs + size - 1))
                if not found:
                    continue
                chosen, keys, first_line, last_line = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(chosen, kind="stable")
                chosen = chosen[order]
                new = np.flatnonzero(hashing.run_starts(chosen))
                at = chosen[new]
                run = pa.StructArray.from_arrays(
                    [pa.array(keys[order].view(np.int64)), pa.array(number[first_line[order]].astype(np.int32)),
                     pa.array(number[last_line[order]].astype(np.int32))],
                    names=["key", "first", "last"])
                lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(chosen)), pa.int32()), run)
                yield pa.RecordBatch.from_arrays([pa.array(lines[at].view(np.int64)), *[batch[c].take(pa.array(text[at] + first)) for c in ("doc_id", "text_id")], lists],
                                                 names=["fingerprint", "doc_id", "text_id", "runs"])

    return map_texts(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")), choose,
        "fingerprint long, doc_id long, text_id long, runs array<struct<key:long,first:int,last:int>>")


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """Cut runs of at least ``run_lines`` lines or ``run_words`` words that occurred before, by ``doc_id`` and then by place.

    The first occurrence stays.  Short single lines that many documents share stay too, for they are
    no run.  Returns all columns of ``docs`` with the shorter ``text``, and ``n_lines_removed``, which takes the place of a
    column of that name.  A text of which nothing is left is empty, and a null text stays null.  Rows without ``doc_id`` come
    first.  Rows with the same ``doc_id`` and text lose the same lines and none to each other; with different texts they are
    documents of their own, in any order.
    """
    marks = saved(fingerprints(docs, run_lines, run_words), "line-fingerprints")
    again = marks.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    runs = marks.join(again, "fingerprint").select("doc_id", "text_id", F.explode("runs").alias("run")).select(F.struct("doc_id", "text_id").alias("doc"), "run.*")
    earliest = runs.groupBy("key").agg(F.min(F.struct("doc", "first")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    later = (runs.join(earliest.select("key", "kept"), "key").where(F.struct("doc", "first") > F.col("kept"))
             .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("cuts")))
    later = small(saved(later, "repeated-lines"))

    @F.pandas_udf("text string, n_lines_removed int")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, cuts, strict=True):
            if text is None or spans is None or not len(spans):
                out.append((text, 0))
                continue
            lines = text.split("\n")
            gone = hashing.covered(np.array([s["first"] for s in spans]), np.array([s["last"] for s in spans]) + 1, len(lines))
            out.append(("\n".join(x for x, y in zip(lines, gone.tolist(), strict=True) if not y), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_lines_removed"])

    # One column for the whole row, so that no name of its columns can clash.
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_id")).alias("doc"))
    done = rows.join(later, "doc", "left").select("row", cut("row.text", "cuts").alias("cut"))
    kept = [F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_lines_removed"]
    return done.select(*kept, "cut.n_lines_removed")
