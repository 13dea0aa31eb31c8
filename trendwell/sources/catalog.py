"""The emoji catalog and the code-point dictionary built from it.

The catalog lists emoji in file order; a later entry for the same code point
overrides an earlier one.  The dictionary maps one code point to one label,
``'&'`` followed by the entry's name with spaces turned into ``'-'``.

Two loading rules exist:

* default: strip one trailing ``-FE0F`` (any case); what remains must be a
  single code point of 1-6 hex digits, at most U+10FFFF.  Other sequences
  (skin tones, joiners, flags, keycaps) are skipped, as are rows without a
  name, so one bad row never stops the load.
* compat: the legacy rule -- every entry is keyed by the code
  point before its first ``'-'``, so a keycap entry ``0023-FE0F-20E3`` makes
  ``'#'`` an emoji, and a later joiner sequence can redefine a single emoji.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendwell import schemas

HEX_CODE_POINT = r"\A[0-9A-Fa-f]{1,6}\z"
HEX_SEQUENCE = r"\A[0-9A-Fa-f]{1,6}(?:-[0-9A-Fa-f]{1,6})+\z"
PRESENTATION_SUFFIX = r"(?i)-FE0F\z"
MAX_CODE_POINT = 0x10FFFF

# The dictionary holds at most one row per code point, so it can never exceed
# 1,114,112 rows.  Below this many rows the lookup side is broadcast; above it
# the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def read_emoji_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog table with its declared schema."""
    return spark.read.schema(schemas.EMOJI_CATALOG).parquet(path)


def read_emoji_json(spark: SparkSession, path: str) -> DataFrame:
    """Read an emoji JSON file as a catalog: ``entry_no, unified, name``.

    The file is one array of objects, laid out in any way; ``entry_no`` is an object's place in it, from 0.  Other members
    are ignored.  What is missing or no text is null, also for an element that is no object, so the dictionary
    rejects that entry alone.
    """
    document = spark.read.text(path, wholetext=True)
    entries = document.select(F.posexplode(F.from_json("value", "array<variant>")).alias("entry_no", "entry"))
    member = lambda name: F.when(F.schema_of_variant(F.try_variant_get("entry", f"$.{name}", "variant")) == "STRING",
                                 F.try_variant_get("entry", f"$.{name}", "string")).alias(name)
    return entries.select("entry_no", member("unified"), member("name"))


def _unit(unified: Column, compat: bool) -> Column:
    """The part of ``unified`` that names the entry's code point."""
    if compat:
        return F.substring_index(unified, "-", 1)
    return F.regexp_replace(unified, PRESENTATION_SUFFIX, "")


def _classified(catalog: DataFrame, compat: bool) -> DataFrame:
    unit = _unit(F.col("unified"), compat)
    is_hex = unit.rlike(HEX_CODE_POINT)
    cp = F.when(is_hex, F.conv(unit, 16, 10).cast("long"))
    return catalog.select(
        "entry_no", "unified", "name",
        unit.alias("unit"),
        cp.alias("cp_long"),
        (F.col("name").isNotNull() & is_hex & (cp <= MAX_CODE_POINT)).alias("valid"),
    )


def label_of(name: Column) -> Column:
    """``'&'`` followed by the name with every U+0020 replaced by ``'-'``."""
    return F.concat(F.lit("&"), F.translate(name, " ", "-"))


def emoji_dictionary(catalog: DataFrame, compat: bool = False) -> DataFrame:
    """One row per code point: ``cp, entry_no, name, label``.

    The entry with the largest ``entry_no`` wins a code point; rejected rows
    never compete.
    """
    valid = _classified(catalog, compat).where("valid")
    winners = (valid.groupBy(F.col("cp_long").cast("int").alias("cp"))
               .agg(F.max(F.struct("entry_no", "name")).alias("w")))
    return winners.select(
        "cp",
        F.col("w.entry_no").alias("entry_no"),
        F.col("w.name").alias("name"),
        label_of(F.col("w.name")).alias("label"),
    )


def emoji_dictionary_rejects(catalog: DataFrame) -> DataFrame:
    """Catalog rows that supply no code point under the default rule, with why.

    ``reason`` is the first that applies: ``null_name``, ``sequence``,
    ``bad_unified`` or ``overridden`` (a later valid row took the code point).
    """
    rows = _classified(catalog, compat=False)
    latest = F.max(F.when(F.col("valid"), F.col("entry_no"))).over(
        Window.partitionBy("cp_long"))
    reason = (F.when(F.col("name").isNull(), "null_name")
              .when(F.col("unit").rlike(HEX_SEQUENCE), "sequence")
              .when(~F.col("valid"), "bad_unified")
              .when(F.col("entry_no") < latest, "overridden"))
    return (rows.select("entry_no", "unified", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _ranges(points: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for p in sorted(points):
        if out and p <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], p))
        else:
            out.append((p, p))
    return out


def candidate_pattern(ascii_points: list[int], blocks: list[int], block_bits: int) -> str:
    """A regex character class covering every code point the dictionary may hold.

    ASCII code points are listed exactly; the rest is covered by blocks of
    ``2**block_bits`` code points, so text in scripts the dictionary does not
    touch is never exploded into characters.
    """
    size = 1 << block_bits
    spans = _ranges(ascii_points) + [
        (lo * size, hi * size + size - 1) for lo, hi in _ranges(blocks)]
    if not spans:
        return "(?!)"
    parts = []
    for lo, hi in spans:
        lo = max(lo, 0)
        hi = min(hi, MAX_CODE_POINT)
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


@dataclass
class EmojiDictionary:
    """A loaded dictionary, ready to label the characters of post text.

    ``frame`` holds ``cp, entry_no, name, label``.  ``pattern`` matches every
    character that could be in the dictionary and is used to pick candidate
    characters before the lookup join.  ``max_code_point`` limits which code
    points can match text (U+FFFF under the compat rule).
    """

    frame: DataFrame
    pattern: str
    rows: int
    compat: bool
    max_code_point: int

    def lookup(self) -> DataFrame:
        """``cp, label`` for the join, broadcast when its size allows."""
        side = (self.frame.where(F.col("cp") <= self.max_code_point)
                .select(F.col("cp").alias("_cp"), F.col("label").alias("_label")))
        return F.broadcast(side) if self.rows <= BROADCAST_MAX_ROWS else side

    @cached_property
    def _label_pages(self) -> str:
        """Labels as a JSON array of pages of ``PAGE`` code points each; null where there is none."""
        labels = {r["_cp"]: r["_label"] for r in self.lookup().collect()}
        used = {cp // PAGE for cp in labels}
        return json.dumps([[labels.get(page * PAGE + i) for i in range(PAGE)] if page in used else None
                           for page in range(max(used, default=-1) + 1)])

    def label_of_character(self, character: Column) -> Column:
        """The label of one character, null when it has none; for dictionaries small enough to broadcast."""
        pages = F.from_json(F.lit(self._label_pages), "array<array<string>>")
        cp = F.ascii(character)
        return F.get(F.get(pages, F.floor(cp / PAGE).cast("int")), cp % PAGE)


BLOCK_BITS = 4
#: Code points per page of the label table.
PAGE = 256


def load_emoji_dictionary(catalog: DataFrame, compat: bool = False,
                          frame: DataFrame | None = None) -> EmojiDictionary:
    """Build the dictionary and the facts the text lookup needs.

    One small aggregate runs on the cluster: the row count and the set of
    16-code-point blocks in use (at most 69,632 values), from which the
    candidate pattern is built.  Pass ``frame`` to reuse a dictionary that was
    already built and stored.
    """
    if frame is None:
        frame = emoji_dictionary(catalog, compat)
    limit = 0xFFFF if compat else MAX_CODE_POINT
    usable = F.col("cp") <= limit
    facts = frame.agg(
        F.count("*").alias("rows"),
        F.array_sort(F.collect_set(F.when(usable & (F.col("cp") < 128), F.col("cp")))).alias("ascii"),
        F.array_sort(F.collect_set(F.when(usable & (F.col("cp") >= 128),
                                          F.shiftright("cp", BLOCK_BITS)))).alias("blocks"),
    ).first()
    pattern = candidate_pattern(list(facts["ascii"]), list(facts["blocks"]), BLOCK_BITS)
    return EmojiDictionary(frame=frame, pattern=pattern, rows=int(facts["rows"]),
                           compat=compat, max_code_point=limit)
