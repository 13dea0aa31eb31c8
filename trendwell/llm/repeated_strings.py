"""Remove byte strings that an earlier document holds too, found by suffix arrays.

No machine could sort the suffixes of a whole corpus, and most of them occur
once.  So each window of the wanted length is filed under its anchor, the short
n-gram in it with the least hash: equal windows share it.  Anchors that occur once
are dropped.  If documents agree in all the text around an anchor, the smallest stands
for them.  It sends this text to the anchor's bucket.  Each bucket sorts its
suffixes, scans their common prefixes with a stack into a tree of intervals, and
keeps the maximal repeats: those that neither a byte more to the left nor to the
right would leave whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendwell.llm import blocks, hashing

LENGTH = 50
WHOLE = 65535
#: Suffix arrays per shuffle partition; more of them need less memory at a time.
SORTED_PARTS = 8
ASKED = "bucket int, block long, regions binary, docs binary"
SENT = f"{ASKED}, sizes binary, bytes binary"
OWNED = "block long, own binary, later binary"
FOUND = "block long, regions binary, starts binary, ends binary"


class Anchored:
    """The anchors of all windows of a block of documents, and the text around each."""

    def __init__(self, table: pa.Table, length: int):
        self.length, gram = length, max(1, length // 3)
        reach, rows, starts, ends, grams, regions, parts = length - gram, [], [], [], [], [], []
        base = 0
        for first, data, offsets in hashing.text_chunks(table["text"]):
            parts.append(data)
            sums = hashing.running(hashing.BYTE_VALUES[data])
            if len(data) >= length:
                keys = hashing.windows(sums, gram)
                anchor = hashing.anchors(keys, reach + 1)
                row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
                anchor = anchor[row[:len(anchor)] == row[length - 1:]]
                anchor = anchor[hashing.run_starts(anchor)]
                row = row[anchor]
                start = np.maximum(anchor - reach, offsets[row])
                end = np.minimum(anchor + length, offsets[row + 1])
                region = hashing.mix(hashing.spans(sums, start, end) ^ (anchor - start + 1).astype(np.uint64))
                for into, value in ((rows, row + first), (starts, start + base), (ends, end + base),
                                    (grams, keys[anchor]), (regions, region)):
                    into.append(value)
            base += len(data)
        joined = lambda values, kind: np.concatenate([np.zeros(0, kind), *values]).astype(kind)
        self.data = joined(parts, np.uint8)
        self.row, self.start, self.end = (joined(x, np.int64) for x in (rows, starts, ends))
        self.gram, self.region = joined(grams, np.uint64), joined(regions, np.uint64)
        self.doc = table["doc_id"].fill_null(0).to_numpy()[self.row]
        #: Of each text around an anchor, the place with the smallest document in this block.
        self.order = np.lexsort((self.doc, self.region))
        self.first = hashing.run_starts(self.region[self.order])


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, ``sizes`` of them, one stretch after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def maximal_repeats(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeats of at least ``length`` bytes among texts, where a smaller document has them too.

    ``data`` holds the texts one after the other.  Returns text number, start
    and end for each occurrence of a maximal repeat in a document that is not
    the smallest of those with this repeat.
    """
    none = np.zeros(0, np.int64)
    offsets = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    place = _stretches(offsets, counts)
    if not len(place):
        return none, none, none
    text = np.repeat(np.arange(len(sizes)), counts)
    keys = hashing.windows(hashing.running(hashing.BYTE_VALUES[data]), length)[place]
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    alone = ~(np.concatenate((same, [False])) | np.concatenate(([False], same)))
    order = np.sort(order[~alone])
    place, text = place[order], text[order]
    if not len(place):
        return none, none, none
    # The suffix array: these suffixes in the order of their bytes, the shorter first.
    left = offsets[text] + sizes[text] - place
    order = np.argsort(left, kind="stable")
    place, text, left = place[order], text[order], left[order]
    depth = int(left.max())
    padded = np.concatenate((data, np.zeros(depth, np.uint8)))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, depth)[place]
    suffixes[np.arange(depth) >= left[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{depth}").ravel(), kind="stable")
    suffixes, place, text, left = suffixes[order], place[order], text[order], left[order]
    differs = suffixes[1:] != suffixes[:-1]
    common = np.where(differs.any(1), differs.argmax(1), depth)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    common[common < length] = 0
    # The byte before each suffix; at the start of a text it equals no other.
    before = np.where(place > offsets[text], data[place - 1].astype(np.int64), 256 + np.arange(len(place)))
    changes = np.concatenate(([0], np.cumsum(before[1:] != before[:-1]))).tolist()
    doc = docs[text]
    smallest, lows, highs, sizes_found, owners = doc.tolist(), [], [], [], []
    stack: list[list[int]] = [[0, 0, 0]]
    for i, shared in enumerate([*common.tolist(), 0]):
        low, least = i, smallest[i]
        while stack[-1][0] > shared:
            size, low, own = stack.pop()
            least = min(own, least)
            if changes[i] != changes[low]:
                lows.append(low)
                highs.append(i + 1)
                sizes_found.append(size)
                owners.append(least)
        if stack[-1][0] < shared:
            stack.append([shared, low, least])
        elif shared:
            stack[-1][2] = min(stack[-1][2], least)
    widths = np.array(highs, np.int64) - np.array(lows, np.int64)
    member = _stretches(np.array(lows, np.int64), widths)
    later = doc[member] > np.repeat(np.array(owners, np.int64), widths)
    size = np.repeat(np.array(sizes_found, np.int64), widths)[later]
    member = member[later]
    start = place[member] - offsets[text[member]]
    return text[member], start, start + size


def _read(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _senders(table: pa.Table) -> np.ndarray:
    return np.repeat(table["block"].to_numpy(), [len(x) // 8 for x in table["regions"].to_pylist()])


def _by_block(block: np.ndarray, **values: np.ndarray) -> pa.Table:
    """One row per block with its part of each array."""
    order = np.argsort(block, kind="stable")
    to, cut = np.unique(block[order], return_index=True)
    split = lambda x: pa.array([y.tobytes() for y in np.split(x[order], cut[1:])] if len(to) else [], pa.binary())
    return pa.table({"block": pa.array(to, pa.int64()), **{name: split(x) for name, x in values.items()}})


def _owners(table: pa.Table) -> pa.Table:
    """Tell each block which texts its documents are the smallest to have, and which a smaller one has."""
    region, doc, block = _read(table, "regions", np.uint64), _read(table, "docs", np.int64), _senders(table)
    order = np.lexsort((doc, region))
    first = np.empty(len(order), bool)
    first[order] = hashing.run_starts(region[order])
    own, later = _by_block(block[first], own=region[first]), _by_block(block[~first], later=region[~first])
    return own.join(later, "block", join_type="full outer")


def _match(table: pa.Table, length: int) -> pa.Table:
    """Tell each block which parts of the texts that it sent are in a smaller document too."""
    region, doc, block = _read(table, "regions", np.uint64), _read(table, "docs", np.int64), _senders(table)
    sizes = _read(table, "sizes", np.uint16).astype(np.int64)
    at, start, end = maximal_repeats(_read(table, "bytes", np.uint8), sizes, doc, length)
    return _by_block(block[at], regions=region[at], starts=start.astype(np.uint16), ends=end.astype(np.uint16))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH,
                            rows_per_block: int = blocks.ROWS_PER_BLOCK) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes found in a smaller document.

    A document is smaller if its ``doc_id`` is.  Texts are compared as UTF-8 bytes;
    strings never reach from one document into the next, may overlap, and are judged
    on the input.  The document with the smallest id keeps its text, and so
    does every repeat within one document.

    Returns ``doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256``, one row
    per input row.  ``kept`` is binary, for a cut may fall within a character.  A null
    or empty text gives an empty ``kept``; texts shorter than ``length`` stay whole;
    rows with the same ``doc_id`` take nothing from each other.  Other columns
    are ignored.
    """
    if not 4 <= length <= 20_000:
        raise ValueError("the length is from 4 to 20,000 bytes")
    grouped = blocks.in_blocks(docs, rows_per_block)
    buckets = blocks.bucket_count(docs)

    def message(table: pa.Table, chosen: Callable[[Anchored], np.ndarray], with_text: bool) -> pa.Table:
        """What the block says of the text around some anchors, one row for each bucket."""
        names = [field.split()[0] for field in (SENT if with_text else ASKED).split(", ")]
        rows = []
        if table.num_rows:
            a = Anchored(table, length)
            at = a.order[a.first]
            at = at[chosen(a)[at]]
            parts = buckets * (SORTED_PARTS if with_text else 1)
            bucket = ((a.gram[at] >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            by = np.argsort(bucket, kind="stable")
            at, (used, cut) = at[by], np.unique(bucket[by], return_index=True)
            for number, part in zip(used.tolist(), np.split(at, cut[1:]), strict=False):
                row = [number, table["block"][0].as_py(), a.region[part].tobytes(), a.doc[part].astype(np.int64).tobytes()]
                if with_text:
                    sizes = a.end[part] - a.start[part]
                    row += [sizes.astype(np.uint16).tobytes(), a.data[_stretches(a.start[part], sizes)].tobytes()]
                rows.append(row)
        kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
        return pa.table([pa.array([row[i] for row in rows], kinds[i]) for i in range(len(names))], names=names)

    def ask(table: pa.Table, reply: pa.Table) -> pa.Table:
        known = blocks.unpacked(reply)
        return message(table, lambda a: hashing.contained(a.gram, known), False)

    def send(table: pa.Table, reply: pa.Table) -> pa.Table:
        own = np.sort(np.frombuffer(b"".join(x for x in reply["own"].to_pylist() if x), np.uint64))
        return message(table, lambda a: hashing.contained(a.region, own), True)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            later = [x or b"" for x in batch["later"].to_pylist()]
            bounds = [pa.array([np.full(len(x) // 8, v, np.uint16).tobytes() for x in later], pa.binary()) for v in (0, WHOLE)]
            yield pa.RecordBatch.from_arrays([batch["block"], pa.array(later, pa.binary()), *bounds], names=["block", "regions", "starts", "ends"])

    def cut(table: pa.Table, reply: pa.Table) -> pa.Table:
        a = Anchored(table, length)
        ordered, doc = a.region[a.order], a.doc[a.order]
        least = doc[a.first][np.cumsum(a.first) - 1]
        copies = a.order[doc > least]
        firsts, keys = a.order[doc == least], ordered[doc == least]
        region, start, end = (np.frombuffer(b"".join(reply[name].to_pylist()), kind)
                              for name, kind in (("regions", np.uint64), ("starts", np.uint16), ("ends", np.uint16)))
        low, high = (np.searchsorted(keys, region, side) for side in ("left", "right"))
        at = firsts[_stretches(low, high - low)]
        start, end = np.repeat(start, high - low).astype(np.int64), np.repeat(end, high - low).astype(np.int64)
        starts = np.concatenate((a.start[copies], a.start[at] + start))
        ends = np.concatenate((a.end[copies], np.minimum(a.end[at], a.start[at] + end)))
        gone = hashing.covered(starts, ends, len(a.data))
        sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(o) for _, _, o in hashing.text_chunks(table["text"]))])
        edges = np.concatenate(([0], np.cumsum(sizes)))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = edges[:-1][sizes > 0]
        opens[inner] = gone[inner]
        total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[edges]).astype(np.int64)
        removed = total(gone)
        left = a.data[~gone].tobytes()
        stops = np.cumsum(sizes - removed).tolist()
        kept = [left[x:y] for x, y in zip([0, *stops], stops, strict=False)]
        return pa.table({"doc_id": table["doc_id"], "kept": pa.array(kept, pa.binary()), "n_bytes": sizes, "n_removed": removed,
                         "n_spans": total(opens), "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())})

    known = blocks.ask(grouped, lambda table, _: Anchored(table, length).gram, buckets)
    asked = grouped.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(ask, ASKED)
    owned = asked.groupBy("bucket").applyInArrow(_owners, OWNED)
    sent = grouped.groupBy("block").cogroup(owned.select("block", "own").groupBy("block")).applyInArrow(send, SENT)
    found = sent.groupBy("bucket").applyInArrow(lambda table: _match(table, length), FOUND).union(owned.mapInArrow(whole, FOUND))
    return grouped.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
