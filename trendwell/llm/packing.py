"""Pack tokenized documents into training sequences by vector best fit.

A sequence has several capacities: tokens, documents, and attention cost (the sum
of squared lengths).  Pieces are placed from the largest to the smallest, each into
the open sequence that it fits best under every capacity at once.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.llm.tables import map_texts

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that are packed together; more fill sequences better and take longer.
GROUP_PIECES = 16_384

#: How byte-level tokenizers part text before they merge bytes: contractions, words, numbers, signs and white space.
PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """The ids of all strings of bytes, if a tokenizer merges them in the order of their ids and does nothing else; else None."""
    model, steps = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and steps.get("type") == "ByteLevel" and steps.get("use_regex", True) and not steps.get("add_prefix_space")
             and not any(spec.get(x) for x in ("normalizer", "truncation", "padding"))
             and not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
    merges = ["".join(x.split(" ") if isinstance(x, str) else x) for x in model.get("merges", [])]
    if not plain or any(model["vocab"].get(x) != 256 + i for i, x in enumerate(merges)):
        return None
    # Bytes that are no visible characters are written as those from 256 on.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(seen)))}
    ranks = {bytes(byte_of[c] for c in x): i for x, i in model["vocab"].items() if i < 256 + len(merges)}
    return ranks if len(ranks) == 256 + len(merges) else None


@lru_cache(maxsize=2)
def _encoder(path: str) -> Callable[[str], list[int]]:
    """The ids of a text, by the file of a tokenizer.

    Byte-level tokenizers run in a smaller encoder with equal ids, five times as fast.  Texts that hold one of the
    tokenizer's added tokens, and other kinds of tokenizers, take the general one.
    """
    import tiktoken
    from tokenizers import Tokenizer

    general = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    slow = lambda text: general.encode(text, add_special_tokens=False).ids
    ranks = _byte_ranks(spec)
    if ranks is None:
        return slow
    fast = tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    added = [x["content"] for x in spec.get("added_tokens") or []]
    return lambda text: slow(text) if any(x in text for x in added) else fast(text)


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those of more than ``max_tokens`` ids.

    Every document ends with ``end_id``.  Pieces of a long document have
    ``max_tokens`` ids, but the first, which has the rest.  Returns ``doc_id, piece,
    start, length, ids_crc32`` and, if asked for, ``ids``.  A null text is empty and
    gives one piece with ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                rows = []
                for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    raw = np.array(encode(text or ""), "<u4").tobytes() + end
                    size = len(raw) // 4
                    stop = size % max_tokens or max_tokens
                    start = piece = 0
                    while start < size:
                        ids = raw[4 * start:4 * stop]
                        rows.append((doc, piece, start, stop - start, zlib.crc32(ids), ids))
                        start, stop, piece = stop, stop + max_tokens, piece + 1
                columns = list(zip(*rows, strict=True))
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=False)]
                if with_ids:
                    arrays.append(pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in columns[5]], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names=[f.split()[0] for f in fields.split(", ")])

    return map_texts(docs.select("doc_id", "text"), cut, fields)


def best_fit(sizes: np.ndarray, capacities: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, int]:
    """Give each row of ``sizes`` a bin such that no bin exceeds any of the ``capacities``.

    ``norm`` picks the bin with the least weighted room left, ``dot`` the one whose
    room points most the way of the piece.  Returns bin numbers and their count.
    """
    sizes, weights = sizes / capacities, weights / weights.sum()
    if (sizes > 1).any():
        raise ValueError("a piece exceeds a capacity")
    chosen = np.empty(len(sizes), np.int64)
    room = np.ones((sizes.shape[1], max(1, len(sizes))))
    count = 0
    slack = 1e-12
    for i in np.lexsort((np.arange(len(sizes)), -(sizes * weights).sum(1))):
        size = sizes[i][:, None]
        left = room[:, :count] - size
        fits = (left >= -slack).all(0)
        if fits.any():
            score = weights @ left**2 if rule == "norm" else -(weights @ (room[:, :count] * size))
            at = int(np.where(fits, score, np.inf).argmin())
        else:
            at, count = count, count + 1
        chosen[i] = at
        room[:, at] -= sizes[i]
    return chosen, count


def pack(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, max_documents: int | None = None,
         max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
         rule: str = "norm", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    A sequence holds at most ``max_tokens`` tokens, ``max_documents`` pieces and an
    attention cost of ``max_attention``; without the latter two, only tokens bind.
    ``weights`` set how much each counts when a sequence is chosen.  Pieces are dealt over
    the cluster and packed ``group_pieces`` at a time, so memory stays bounded; offsets in a
    sequence have no gaps.  Numbers of sequences are unique but not consecutive.
    """
    capacities = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], float)
    weight = np.array(weights, float)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        following = TaskContext.get().partitionId() << 36
        waiting: list[pa.RecordBatch] = []

        def emit(table: pa.Table) -> Iterator[pa.RecordBatch]:
            nonlocal following
            length = table["length"].to_numpy()
            chosen, count = best_fit(np.stack([length, np.ones(len(length)), length.astype(float)**2], 1), capacities, weight, rule)
            order = np.argsort(chosen, kind="stable")
            ends = np.cumsum(length[order])
            first = np.searchsorted(chosen[order], np.arange(count))
            offset = np.empty(len(length), np.int64)
            offset[order] = ends - length[order] - (ends - length[order])[first][chosen[order]]
            yield from (table.append_column("sequence_id", pa.array(chosen + following))
                        .append_column("offset", pa.array(offset)).to_batches())
            following += count

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= 2 * group_pieces:
                table = pa.Table.from_batches(waiting)
                yield from emit(table.slice(0, group_pieces))
                waiting = table.slice(group_pieces).to_batches()
        if sum(map(len, waiting)):
            yield from emit(pa.Table.from_batches(waiting))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.repartition("doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "piece")
    return dealt.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   with_ids: bool = False, **limits) -> DataFrame:
    """Tokenize, cut and pack all documents; see ``token_pieces`` and ``pack``.

    An empty table gives no rows; repeated rows are packed as often as they occur.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return pack(token_pieces(docs, tokenizer, max_tokens, end_id, with_ids), max_tokens, **limits)
