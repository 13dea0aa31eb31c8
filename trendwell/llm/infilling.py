"""Turn documents into fill-in-the-middle examples, cut at line ends that a learned index finds.

A cut falls after so many lines of a text.  Where that is, a rank index tells: straight lines
fitted through the offsets of all line ends of many texts predict the offset of the n-th within a
known error, and a stored residual corrects the prediction exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.llm.hashing import text_chunks
from trendwell.llm.tables import map_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: By how much a prediction may be off; residuals take two bytes each.
MAX_ERROR = 1000


class RankIndex:
    """The n-th of increasing offsets, from a few straight lines and one small residual for each offset.

    A line starts at an offset and goes on for as long as some slope keeps all its offsets
    within ``max_error``.
    """

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        first, slopes, start = [], [], 0
        while start < len(offsets):
            low, high, end, reach = 0.0, np.inf, start + 1, 64
            while end < len(offsets):
                ranks = np.arange(end, min(end + reach, len(offsets)))
                rise, steps = offsets[ranks] - offsets[start], ranks - start
                lows = np.maximum(np.maximum.accumulate((rise - max_error) / steps), low)
                highs = np.minimum(np.minimum.accumulate((rise + max_error) / steps), high)
                apart = lows > highs
                good = int(apart.argmax()) if apart.any() else len(ranks)
                if good:
                    low, high, end = lows[good - 1], highs[good - 1], end + good
                if good < len(ranks):
                    break
                reach *= 2
            first.append(start)
            slopes.append((low + high) / 2 if np.isfinite(high) else 0.0)
            start = end
        self.first, self.slopes = np.array(first, np.int64), np.array(slopes)
        self.bases = offsets[self.first]
        self.residuals = (offsets - self.predicted(np.arange(len(offsets)))).astype(np.int16)

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        return self.bases[line] + np.rint((ranks - self.first[line]) * self.slopes[line]).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self.predicted(ranks) + self.residuals[ranks]


def line_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where lines end in a run of texts: after each line break, and where a text ends without one."""
    return np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:][np.diff(offsets) > 0])


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the document's id and the seed alone."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Cut every text at two line ends drawn from its id, and move the middle to the end.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``, one row per input row; ``n`` is the
    number of lines.  Form ``psm`` is prefix, suffix, middle, each behind its mark; ``spm`` has the suffix first.
    ``percent`` of the texts are changed.  The others are ``plain``, as are empty ones and those that hold a
    mark themselves; their output is the text and they have no ``prefix_chars`` and ``middle_chars``.
    ``middle_chars`` and ``prefix_chars`` count code points.  A null text is empty.  Rows with the same id and text have
    the same output.  Other columns are ignored.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"]):
                ids = batch["doc_id"].slice(first, len(offsets) - 1)
                drawn = np.array([draws(x, seed) for x in ids.to_pylist()], np.int64)
                ends = line_ends(data, offsets)
                index = RankIndex(ends)
                before = np.searchsorted(ends, offsets, "right")
                before[offsets == 0] = 0
                lines = np.diff(before)
                cuts = np.sort(drawn[:, :2] % (lines + 1)[:, None], axis=1)
                starts = offsets[:-1, None]
                places = np.where(cuts > 0, index[np.maximum(before[:-1, None] + cuts - 1, 0)], starts) if len(ends) else starts + cuts
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                sizes = np.diff(chars[np.concatenate((starts, places), axis=1)], axis=1)
                raw = data.tobytes()
                outputs, forms = [], []
                for start, (one, two), end, (_, _, change, order) in zip(offsets.tolist(), places.tolist(), offsets[1:].tolist(), drawn.tolist(), strict=False):
                    text = raw[start:end]
                    if not text or change % 100 >= percent or any(x in text for x in MARKS):
                        outputs.append(text)
                        forms.append(PLAIN)
                        continue
                    parts = [MARKS[0], raw[start:one], MARKS[1], raw[two:end], MARKS[2], raw[one:two]]
                    suffix_first = order % 100 < suffix_first_percent
                    outputs.append(b"".join(parts[2:4] + parts[:2] + parts[4:] if suffix_first else parts))
                    forms.append(SUFFIX_FIRST if suffix_first else PREFIX_FIRST)
                plain = np.array(forms) == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(lines), pa.array(forms), pa.array(sizes[:, 0], mask=plain), pa.array(sizes[:, 1], mask=plain),
                     pa.array(outputs, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return map_texts(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), transform,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
