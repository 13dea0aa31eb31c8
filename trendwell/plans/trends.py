"""Trend queries over a posts DataFrame: per-window rankings of each kind.

Each function takes DataFrames (statuses with ``status_id, received_at,
lang, text``; a loaded emoji dictionary) and returns a DataFrame; nothing is
collected.  The compat variants apply the legacy literal rules, so that
earlier published figures can be reproduced: empty keys rank, and emoji
come from the compat dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.functions.text import hosts, urls
from trendwell.functions.time import window_end, window_start
from trendwell.operators import mentions as m
from trendwell.operators.filters import filter_language
from trendwell.operators.windows import rank_counts, sliding_counts, windowed_counts
from trendwell.sources.catalog import EmojiDictionary
from trendwell.session import ensure_checkpoint_dir

RANKED = ["window_start", "window_end", "key", "n", "rank"]


def english(statuses: DataFrame, langs: Sequence[str] = ("en",)) -> DataFrame:
    """Posts in ``langs``."""
    return filter_language(statuses, langs)


def trending(mentions: DataFrame, k: int | None = 5, seconds: int = 1,
             ts: str = "received_at") -> DataFrame:
    """Top ``k`` keys of one kind per tumbling window: ``window_start, window_end, key, n, rank``."""
    counts = windowed_counts(mentions, seconds, ts=ts, by=("key",))
    return rank_counts(counts, group=("window_start",), k=k).select(*RANKED)


def trending_hashtags(statuses: DataFrame, k: int = 5, langs: Sequence[str] = ("en",)) -> DataFrame:
    return trending(m.hashtag_mentions(english(statuses, langs)), k)


def trending_urls(statuses: DataFrame, k: int = 5) -> DataFrame:
    return trending(m.secure_url_mentions(english(statuses)), k)


def trending_domains(statuses: DataFrame, k: int = 5) -> DataFrame:
    return trending(m.domain_mentions(english(statuses)), k)


def trending_photo_hosts(statuses: DataFrame, k: int = 5) -> DataFrame:
    return trending(m.photo_host_mentions(english(statuses)), k)


def trending_emoji(statuses: DataFrame, dictionary: EmojiDictionary, k: int = 5) -> DataFrame:
    return trending(m.emoji_mentions(english(statuses), dictionary), k)


def sliding_hashtag_counts(statuses: DataFrame, length: int = 60, slide: int = 1) -> DataFrame:
    """Hashtags per window ``[s, s + length)`` for every whole second ``s``."""
    return sliding_counts(m.hashtag_mentions(english(statuses)), length, slide, by=("key",))


def sliding_trending_hashtags(statuses: DataFrame, k: int = 5, length: int = 60,
                              slide: int = 1) -> DataFrame:
    counts = sliding_hashtag_counts(statuses, length, slide)
    return rank_counts(counts, group=("window_start",), k=k).select(*RANKED)


def trending_hashtags_event_time(statuses: DataFrame, k: int = 5, seconds: int = 60) -> DataFrame:
    """Top hashtags per window of posting time (``created_at``), however late a post arrived.

    Rows whose ``created_at`` is missing or not in the connector's format are
    left out.
    """
    from trendwell.functions.time import posted_at
    posts = english(statuses).withColumn("posted_at", posted_at("created_at"))
    posts = posts.where(F.col("posted_at").isNotNull())
    mentions = posts.select("posted_at", F.explode(m.hashtags("text")).alias("key"))
    return trending(mentions, k, seconds=seconds, ts="posted_at")


# --- every kind at once -------------------------------------------------------

def entity_mentions(statuses: DataFrame, dictionary: EmojiDictionary | None,
                    kinds: Sequence[str] = m.KINDS) -> DataFrame:
    return m.all_entity_mentions(english(statuses), dictionary, kinds)


def all_windowed_counts(statuses: DataFrame, dictionary: EmojiDictionary | None,
                        kinds: Sequence[str] = m.KINDS, seconds: int = 1) -> DataFrame:
    return windowed_counts(entity_mentions(statuses, dictionary, kinds), seconds)


def ranked_counts(statuses: DataFrame, dictionary: EmojiDictionary | None,
                  kinds: Sequence[str] = m.KINDS, k: int | None = None) -> DataFrame:
    """Every window's counts per kind with rank; ``k`` keeps the top ``k``."""
    return rank_counts(all_windowed_counts(statuses, dictionary, kinds), k=k)


def top_k_counts(statuses: DataFrame, dictionary: EmojiDictionary | None,
                 kinds: Sequence[str] = m.KINDS, k: int = 5) -> DataFrame:
    return ranked_counts(statuses, dictionary, kinds, k)


def ranked_with_posts(statuses: DataFrame, dictionary: EmojiDictionary | None,
                      kinds: Sequence[str] = m.KINDS, k: int | None = 5,
                      seconds: int = 1) -> DataFrame:
    """Top ``k`` per window and kind, plus one ``post`` row per window holding its post count.

    Posts and mentions are counted in one pass over the input, and the
    small ranked result is checkpointed, so jobs that need both the volume
    and the rankings never scan the posts twice.
    """
    mentions = m.all_entity_mentions(english(statuses), dictionary, kinds, with_post=True)
    ranked = rank_counts(windowed_counts(mentions, seconds), k=k)
    ensure_checkpoint_dir(statuses.sparkSession)
    return ranked.checkpoint()


def split_posts(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(volume, top) from :func:`ranked_with_posts`."""
    volume = ranked.where(F.col("kind") == "post").select("window_start", "window_end", "n")
    return volume, ranked.where(F.col("kind") != "post")


def minute_trend_report(statuses: DataFrame, dictionary: EmojiDictionary, k: int = 5) -> DataFrame:
    """Per minute and kind: the top ``k`` keys with the minute's post volume."""
    volume, top = split_posts(ranked_with_posts(statuses, dictionary, k=k, seconds=60))
    return (top.join(volume.select("window_start", F.col("n").alias("posts")), "window_start")
            .select("window_start", "window_end", "kind", F.col("rank").cast("int").alias("rank"),
                    "key", "n", "posts"))


def rising_entities(statuses: DataFrame, dictionary: EmojiDictionary, seconds: int = 600, k: int = 5) -> DataFrame:
    """Per window and kind: the ``k`` keys that gained most mentions over the window before.

    Returns ``window_start, window_end, kind, rank, key, n, previous_n``.  Each mention counts for its own window and as
    an earlier one for the next, so one grouping has both numbers and a key may be absent from any window.
    """
    start = window_start("received_at", seconds)
    sides = F.array(F.struct(start.alias("window_start"), F.lit(1).alias("now"), F.lit(0).alias("before")),
                    F.struct(window_end(start, seconds).alias("window_start"), F.lit(0).alias("now"), F.lit(1).alias("before")))
    counts = (entity_mentions(statuses, dictionary).select("kind", "key", F.inline(sides))
              .groupBy("window_start", "kind", "key").agg(F.sum("now").alias("n"), F.sum("before").alias("previous_n"))
              .withColumn("growth", F.col("n") - F.col("previous_n")).where("growth > 0"))
    return rank_counts(counts, k=k, n="growth").select(
        "window_start", window_end("window_start", seconds).alias("window_end"), "kind", F.col("rank").cast("int").alias("rank"),
        "key", "n", "previous_n")


def entity_reach(statuses: DataFrame, dictionary: EmojiDictionary) -> DataFrame:
    """How many accounts and posts mention each key, and how often: ``kind, key, accounts, posts, mentions``.

    All are exact.  Spark first drops repeats per key and account or post, spread over the cluster by all of these
    columns, so a key in a third of all posts is no task of its own.
    """
    mentions = m.all_entity_mentions(english(statuses), dictionary, keep=(m.ID, "user_id"))
    return mentions.groupBy("kind", "key").agg(F.count_distinct("user_id").alias("accounts"), F.count_distinct(m.ID).alias("posts"),
                                               F.count("*").alias("mentions"))


def repost_reach(statuses: DataFrame) -> DataFrame:
    """How far each reposted post spread, with the post itself if it is in the table.

    Returns ``reposted_id, reposts, accounts, last_repost_at, received_at, text``.  Reposts are English posts; the original may be
    in any language, and its earliest delivery counts.  Both sides have one row per post before they meet, and only
    texts of reposted posts are shuffled.
    """
    reposts = (english(statuses).where("retweet_of is not null").groupBy(F.col("retweet_of").alias("reposted_id"))
               .agg(F.count_distinct(m.ID).alias("reposts"), F.count_distinct("user_id").alias("accounts"),
                    F.max("received_at").alias("last_repost_at")))
    wanted = english(statuses).where("retweet_of is not null").select(F.col("retweet_of").alias(m.ID)).distinct()
    # Between deliveries at the same time the smallest text counts, null last.
    first = F.min(F.struct("received_at", F.col("text").isNull().alias("no_text"), "text")).alias("first")
    originals = (statuses.select(m.ID, "received_at", "text").join(wanted, m.ID, "left_semi").groupBy(F.col(m.ID).alias("reposted_id"))
                 .agg(first))
    return reposts.join(originals, "reposted_id", "left").select(
        "reposted_id", "reposts", "accounts", "last_repost_at", "first.received_at", "first.text")


def approx_distinct_keys_per_window(statuses: DataFrame, dictionary: EmojiDictionary,
                                    seconds: int = 60, lg_k: int = 14) -> DataFrame:
    """Estimated distinct keys per window and kind, from mergeable HLL sketches.

    Sketches are built per task and merged, so only sketches cross the
    network.  Small sets are kept as exact coupon lists inside the sketch;
    large ones have a relative standard error of about ``1.04 / 2**(lg_k/2)``
    (0.8% for the default), far inside a 5% bound.
    """
    mentions = entity_mentions(statuses, dictionary)
    return (mentions.groupBy(window_start("received_at", seconds).alias("window_start"), "kind")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k)).cast("double")
                 .alias("distinct_keys")))


# --- compat: the legacy literal rules ---------------------------------------

def compat_mentions(statuses: DataFrame, compat_dictionary: EmojiDictionary,
                    kinds: Sequence[str] = m.KINDS, with_post: bool = False) -> DataFrame:
    """Mentions under the literal rules, from one pass over the posts.

    Emoji come from the compat dictionary; each post without an emoji label
    adds one empty key of kind emoji, and each post without a host one empty
    key of kind domain.  ``with_post`` adds one ``post`` row per post.
    """
    kinds = [k for k in m.KINDS if k in kinds]
    base = english(statuses).select(m.ID, m.TS, "text", urls("text").alias("_urls"))
    base = base.select(m.ID, m.TS, "text", "_urls", hosts(F.col("_urls")).alias("_hosts"),
                       m.hashtags("text").alias("_tags"))
    carry = ("_urls", "_hosts", "_tags")
    if "emoji" in kinds:
        base = m.emoji_labels(base, compat_dictionary, keep=(m.ID, m.TS), carry=carry)
    def tagged(kind: str, values):
        return F.transform(values, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("key")))

    def or_empty(values):
        return F.when(F.size(values) == 0, F.array(F.lit(""))).otherwise(values)

    arrays = []
    if with_post:
        arrays.append(tagged("post", F.array(F.lit(""))))
    if "hashtag" in kinds:
        arrays.append(tagged("hashtag", F.col("_tags")))
    if "emoji" in kinds:
        arrays.append(tagged("emoji", or_empty(F.col("emoji"))))
    if "url" in kinds:
        arrays.append(tagged("url", F.filter("_urls", m.is_secure_url)))
    if "domain" in kinds:
        arrays.append(tagged("domain", or_empty(F.col("_hosts"))))
    if "photo" in kinds:
        arrays.append(tagged("photo", F.filter("_hosts", lambda h: m.is_photo_host(h))))
    combined = F.concat(*arrays) if len(arrays) > 1 else arrays[0]
    return base.select(m.ID, m.TS, F.inline(combined))


def compat_top_k(statuses: DataFrame, compat_dictionary: EmojiDictionary,
                 kinds: Sequence[str] = m.KINDS, k: int | None = 5,
                 with_post: bool = False) -> DataFrame:
    counts = windowed_counts(compat_mentions(statuses, compat_dictionary, kinds, with_post))
    return rank_counts(counts, k=k)


def trending_compat(statuses: DataFrame, compat_dictionary: EmojiDictionary, kind: str,
                    k: int = 5) -> DataFrame:
    """Top ``k`` of one kind per window, empty keys included."""
    return compat_top_k(statuses, compat_dictionary, (kind,), k).select(*RANKED)
