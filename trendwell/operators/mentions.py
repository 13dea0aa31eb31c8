"""Entity extraction: posts in, one row per entity mention out.

Every extractor is a narrow transformation (no shuffle): text is turned into
an array with a built-in regular-expression function and exploded.  The emoji
extractor adds one join against the dictionary, broadcast when the dictionary
is small enough (it never exceeds one row per code point).

Input posts carry ``status_id``, ``received_at`` and ``text``; mentions carry
``status_id``, ``received_at``, ``kind`` (for the combined extractor) and
``key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.functions.text import (
    PHOTO_NEEDLES, hashtags, host_of, hosts, is_photo_host, is_secure_url, urls,
)
from trendwell.sources.catalog import BROADCAST_MAX_ROWS, EmojiDictionary

KINDS = ("hashtag", "emoji", "url", "domain", "photo")

ID = "status_id"
TS = "received_at"


def hashtag_mentions(posts: DataFrame) -> DataFrame:
    """One row per hashtag token, verbatim, repeats kept."""
    return posts.select(ID, TS, F.explode(hashtags("text")).alias("key"))


def url_mentions(posts: DataFrame) -> DataFrame:
    """One row per URL match of any supported scheme."""
    return posts.select(ID, TS, F.explode(urls("text")).alias("key"))


def secure_url_mentions(posts: DataFrame) -> DataFrame:
    """URL mentions whose scheme is written 'https' in lower case."""
    return url_mentions(posts).where(is_secure_url("key"))


def domain_mentions(posts: DataFrame) -> DataFrame:
    """One row per non-empty host of a URL of any scheme."""
    return (url_mentions(posts)
            .select(ID, TS, host_of("key").alias("key"))
            .where(F.col("key") != ""))


def photo_host_mentions(posts: DataFrame, needles: Sequence[str] = PHOTO_NEEDLES) -> DataFrame:
    """Host mentions that point to a photo service."""
    return domain_mentions(posts).where(is_photo_host("key", tuple(needles)))


def emoji_candidates(text: Column | str, dictionary: EmojiDictionary) -> Column:
    """Characters of ``text`` that could be in the dictionary, in text order."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(dictionary.pattern), 0)


def emoji_mentions(posts: DataFrame, dictionary: EmojiDictionary) -> DataFrame:
    """One row per character of text found in the dictionary, as its label.

    Text is read by code point, so emoji above U+FFFF match (unless the
    dictionary was loaded under the compat rule).
    """
    chars = posts.select(ID, TS, F.explode(emoji_candidates("text", dictionary)).alias("ch"))
    lookup = dictionary.lookup()
    return (chars.join(lookup, F.ascii("ch") == lookup["_cp"])
            .select(ID, TS, F.col("_label").alias("key")))


def _tagged(kind: str, values: Column) -> Column:
    return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("key"),
                                                  F.lit(None).cast("int").alias("cp")))


def entity_array(kinds: Sequence[str], dictionary: EmojiDictionary | None = None,
                 needles: Sequence[str] = PHOTO_NEEDLES, url_col: str = "_urls",
                 host_col: str = "_hosts", with_post: bool = False) -> Column:
    """``array<struct<kind, key, cp>>`` of a post's entities of ``kinds``.

    Emoji appear as candidate characters with ``cp`` set and no key; the
    dictionary join fills the key.  ``url_col`` must hold ``urls(text)`` and
    ``host_col`` their non-empty hosts.
    ``with_post`` adds one ``('post', '')`` element, so that post volume is
    counted in the same pass as the mentions.
    """
    parts = []
    if with_post:
        parts.append(F.array(F.struct(F.lit("post").alias("kind"), F.lit("").alias("key"),
                                      F.lit(None).cast("int").alias("cp"))))
    u = F.col(url_col)
    if "hashtag" in kinds:
        parts.append(_tagged("hashtag", hashtags("text")))
    if "url" in kinds:
        parts.append(_tagged("url", F.filter(u, is_secure_url)))
    if "domain" in kinds or "photo" in kinds:
        h = F.col(host_col)
        if "domain" in kinds:
            parts.append(_tagged("domain", h))
        if "photo" in kinds:
            parts.append(_tagged("photo", F.filter(h, lambda x: is_photo_host(x, tuple(needles)))))
    if "emoji" in kinds:
        if dictionary is None:
            raise ValueError("the emoji kind needs a dictionary")
        parts.append(F.transform(
            emoji_candidates("text", dictionary),
            lambda c: F.struct(F.lit("emoji").alias("kind"), F.lit(None).cast("string").alias("key"),
                               F.ascii(c).alias("cp"))))
    if not parts:
        raise ValueError("no entity kind selected")
    if len(parts) == 1:
        return parts[0]

    return F.concat(*parts) if len(parts) > 1 else parts[0]


def all_entity_mentions(posts: DataFrame, dictionary: EmojiDictionary | None = None,
                        kinds: Sequence[str] = KINDS, needles: Sequence[str] = PHOTO_NEEDLES,
                        keep: Sequence[str] = (ID, TS), with_post: bool = False) -> DataFrame:
    """Mentions of every selected kind in one pass over the posts.

    The URL regex runs once per post and feeds the url, domain and photo
    kinds; emoji candidates are resolved by one left join, so the posts are
    scanned once whatever the number of kinds.  ``with_post`` adds one row of
    kind ``post`` (key '') per post.
    """
    kinds = [k for k in KINDS if k in kinds]
    with_urls = posts.select(*keep, "text", urls("text").alias("_urls"))
    with_hosts = with_urls.select(*keep, "text", "_urls", hosts(F.col("_urls")).alias("_hosts"))
    exploded = with_hosts.select(*keep, F.inline(entity_array(kinds, dictionary, needles,
                                                              with_post=with_post)))
    if "emoji" not in kinds:
        return exploded.select(*keep, "kind", "key")
    lookup = dictionary.lookup()
    joined = exploded.join(lookup, exploded["cp"] == lookup["_cp"], "left")
    return (joined.where(F.col("cp").isNull() | F.col("_label").isNotNull())
            .select(*keep, "kind", F.coalesce(F.col("key"), F.col("_label")).alias("key")))


def distinct_urls_per_post(statuses: DataFrame) -> DataFrame:
    """Distinct ``(status_id, url)`` pairs over every post, any language.

    Repeats within a post collapse before the shuffle; repeated rows of the
    same status collapse in the aggregation.
    """
    return (statuses.select(ID, F.explode(F.array_distinct(urls("text"))).alias("url"))
            .distinct())


def emoji_labels(posts: DataFrame, dictionary: EmojiDictionary, keep: Sequence[str],
                 carry: Sequence[str] = ()) -> DataFrame:
    """Each post with ``emoji``: its labels in text order (an empty array when none).

    Characters are labelled inside the post's own row, so no post is shuffled.
    Only a dictionary too large to broadcast is joined instead.
    """
    if dictionary.rows > BROADCAST_MAX_ROWS:
        return _joined_labels(posts, dictionary, keep, carry)
    found = F.transform(emoji_candidates("text", dictionary), dictionary.label_of_character)
    return posts.select(*keep, *carry, F.filter(found, lambda x: x.isNotNull()).alias("emoji"))


def _joined_labels(posts: DataFrame, dictionary: EmojiDictionary, keep: Sequence[str],
                   carry: Sequence[str]) -> DataFrame:
    """:func:`emoji_labels` by a join.

    Candidate characters are exploded with their positions, labelled by the
    dictionary join, and regrouped per post.  The regrouping is a shuffle on
    a unique row id, so no key can be hot; columns in ``carry`` ride along.
    """
    rows = posts.select(*keep, *carry, "text").withColumn("_row", F.monotonically_increasing_id())
    chars = rows.select("_row", *keep, *carry,
                        F.posexplode_outer(emoji_candidates("text", dictionary)).alias("pos", "ch"))
    lookup = dictionary.lookup()
    labelled = chars.join(lookup, F.ascii("ch") == lookup["_cp"], "left")
    grouped = labelled.groupBy("_row").agg(
        *[F.any_value(c).alias(c) for c in [*keep, *carry]],
        F.array_sort(F.collect_list(F.when(F.col("_label").isNotNull(),
                                           F.struct("pos", "_label")))).alias("_labels"))
    return grouped.select(*keep, *carry,
                          F.transform("_labels", lambda x: x["_label"]).alias("emoji"))


def emoji_annotation(posts: DataFrame, dictionary: EmojiDictionary) -> DataFrame:
    """English posts with their emoji labels as an array and as a string.

    ``emoji_text`` is each label followed by one space, '' when none.
    """
    labelled = emoji_labels(posts, dictionary, keep=(ID, TS))
    return labelled.select(
        ID, TS, "emoji",
        F.concat_ws("", F.transform("emoji", lambda x: F.concat(x, F.lit(" ")))).alias("emoji_text"))


def emoji_counts_per_post(posts: DataFrame, dictionary: EmojiDictionary) -> DataFrame:
    """Histogram of labels per status id: ``status_id, key, n``."""
    return emoji_mentions(posts, dictionary).groupBy(ID, "key").agg(F.count("*").alias("n"))


def post_entities(posts: DataFrame, dictionary: EmojiDictionary,
                  needles: Sequence[str] = PHOTO_NEEDLES) -> DataFrame:
    """Each post with arrays of its hashtags, URLs, hosts and emoji labels.

    Arrays keep text order and repeats; a post without entities gets empty
    arrays.
    """
    base = posts.select(ID, TS, "text", urls("text").alias("urls"))
    arrays = base.select(ID, TS, "text", hashtags("text").alias("hashtags"), "urls",
                         hosts(F.col("urls")).alias("hosts"))
    labelled = emoji_labels(arrays, dictionary, keep=(ID, TS), carry=("hashtags", "urls", "hosts"))
    return labelled.select(ID, TS, "hashtags", "urls", "hosts", "emoji")
