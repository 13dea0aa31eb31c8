"""Tell the language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.llm.hashing import mix
from trendwell.llm.tables import map_texts

SIZES = (1, 2, 3)
SLOTS = 1 << 16
#: About as many labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 5_000
UNDETERMINED = "und"
CHUNK_CHARACTERS = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Log-probability of each slot in each language: slots by languages.
    scores: np.ndarray
    prior: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARACTERS or i == len(texts) - 1:
            yield first, [x or "" for x in texts[first:i + 1]]
            first, size = i + 1, 0


def slots_of(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashed n-grams of letters, with the text number of each; and each text's count of letters.

    Texts are lower-cased; whatever is between words counts as one space.
    """
    points = np.frombuffer(" ".join([*texts, ""]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(x) for x in texts]) + 1
    if sizes.sum() != len(points):  # a few capitals have longer small forms
        texts = [x.lower() for x in texts]
        sizes = np.array([len(x) for x in texts]) + 1
        points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    letter = _letters()[points]
    counts = np.bincount(text[letter], minlength=len(texts))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    points, text = np.where(letter, points, 32)[keep].astype(np.uint64), text[keep]
    slots, owners = [], []
    key = np.zeros(len(points), np.uint64)
    for size in range(1, max(SIZES) + 1):
        key = key[:len(points) - size + 1] * np.uint64(0x110001) + points[size - 1:]
        if size in SIZES:
            within = text[:len(key)] == text[size - 1:]
            slots.append((mix(key[within] + np.uint64(size)) % np.uint64(SLOTS)).astype(np.int32))
            owners.append(text[:len(key)][within])
    return slots, owners, counts


def learn_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
                    smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled rows.

    Of a language with more than ``texts_per_language`` rows, a share of about that
    many is taken, by a hash of the text.  Rows without text or language are
    left out.  The n-grams are counted on the cluster; the driver gets one sum for each slot and language.
    """
    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    grain = 1_000_000
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(grain, -(-grain * texts_per_language // n)))])
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(grain)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for first, texts in _chunks(batch["text"].to_pylist()):
                slots, owners, _ = slots_of(texts)
                lang = np.array(langs[first:first + len(texts)])
                for name in set(lang.tolist()):
                    own = lang == name
                    totals.setdefault(name, np.zeros(SLOTS, np.int64))
                    for slot, owner in zip(slots, owners, strict=True):
                        totals[name] += np.bincount(slot[own[owner]], minlength=SLOTS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used, pa.int64()), pa.array(total[used])],
                                             names=["lang", "slot", "n"])

    sums = map_texts(rows, count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((SLOTS, len(languages)), smoothing)
    np.add.at(table, (sums["slot"].to_numpy(np.int64), np.searchsorted(languages, sums["lang"].to_numpy(str)) if len(sums) else []), sums["n"].to_numpy(float))
    prior = np.array([counts[x] for x in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32), np.log(prior / prior.sum()))


def _judged(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the number of its language, -1 if it has none; how sure that is; and how far the language explains it.

    The last is the mean log-probability of its n-grams above that of n-grams drawn at random.
    """
    best, sure, gain = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
    for _, part in _chunks(texts):
        slots, owners, letters = slots_of(part)
        total, grams = np.tile(model.prior, (len(part), 1)), np.zeros(len(part))
        if not model.languages:
            best.append(np.full(len(part), -1))
            sure.append(grams)
            gain.append(grams)
            continue
        for slot, owner in zip(slots, owners, strict=True):
            grams += np.bincount(owner, minlength=len(part))
            for k in range(len(model.languages)):
                total[:, k] += np.bincount(owner, model.scores[slot, k], len(part))
        first = total.argmax(1)
        best.append(np.where(letters > 0, first, -1))
        sure.append(np.where(letters > 0, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1), 0.0))
        gain.append((total.max(1) - model.prior[first]) / np.maximum(grams, 1) + np.log(SLOTS))
    return np.concatenate(best), np.concatenate(sure), np.concatenate(gain)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Judge every whole text: ``doc_id, lang_pred, score``, one row per input row.

    ``score`` is the probability of the language given the text.  A text that is null or
    has no letter is ``und`` with score 0; so is every text if the model knows no
    language.  Between equal languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in batches:
            best, sure, _ = _judged(batch["text"].to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names[best], pa.string()), pa.array(sure, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return map_texts(docs.select("doc_id", "text"), judge, "doc_id long, lang_pred string, score double")


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in one of the model's languages.

    A text without letters goes, and so does one whose n-grams are less likely in every language than if drawn
    at random, as those of an unknown script are.  If the model knows no language, nothing is left.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, _, gain = _judged(batch["text"].to_pylist(), shared.value)
            yield batch.filter(pa.array((best >= 0) & (gain > 0)))

    return map_texts(docs, choose, docs.schema)


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of documents from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2
