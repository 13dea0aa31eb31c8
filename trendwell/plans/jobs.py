"""Ready-to-run jobs over a folder of tables.

Every job takes a session and the folder that holds the input tables (each
table is ``<folder>/<name>.parquet``, a file or a folder of files) and
returns a DataFrame.  Jobs that must write (store tables, snapshots,
annotated posts) write below ``spark.checkpoint.dir`` in a fresh folder per
run and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendwell import schemas
from trendwell.operators import accumulate as acc
from trendwell.operators import mentions as m
from trendwell.plans import trends as tr
from trendwell.plans.store import TrendStore, collect_batch, store_top_n
from trendwell.session import ensure_checkpoint_dir, new_run_dir, prepare
from trendwell.sinks import snapshots as snap
from trendwell.sinks.tables import publish_window_counts as publish
from trendwell.sources import landed as ld
from trendwell.sources.catalog import (
    emoji_dictionary as build_dictionary, emoji_dictionary_rejects as rejects,
    load_emoji_dictionary, read_emoji_catalog,
)
from trendwell.sources.statuses import load_posts as write_posts, read_statuses


def table(tables: str, name: str) -> str:
    """Path of table ``name`` in the folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def _statuses(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return read_statuses(spark, table(tables, "statuses"))


def _catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_emoji_catalog(spark, table(tables, "emoji_catalog"))


def _dictionary(spark: SparkSession, tables: str, compat: bool = False):
    return load_emoji_dictionary(_catalog(spark, tables), compat=compat)


def _english(spark: SparkSession, tables: str) -> DataFrame:
    return tr.english(_statuses(spark, tables))


# --- posts and mentions -------------------------------------------------------

def english_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Statuses in English (language exactly 'en'), all columns, repeats kept."""
    return _english(spark, tables)


def hashtag_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per hashtag token of an English post."""
    return m.hashtag_mentions(_english(spark, tables))


def url_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per URL of any supported scheme in an English post."""
    return m.url_mentions(_english(spark, tables))


def secure_url_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """URL mentions written with a lower-case 'https' scheme."""
    return m.secure_url_mentions(_english(spark, tables))


def domain_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per non-empty link host in an English post."""
    return m.domain_mentions(_english(spark, tables))


def photo_host_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Host mentions that point to a photo service."""
    return m.photo_host_mentions(_english(spark, tables))


def emoji_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per emoji label in an English post, by code point."""
    return m.emoji_mentions(_english(spark, tables), _dictionary(spark, tables))


def emoji_mentions_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Emoji labels under the legacy rule (compat dictionary, nothing above U+FFFF)."""
    return m.emoji_mentions(_english(spark, tables), _dictionary(spark, tables, compat=True))


def all_entity_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Mentions of all five kinds from one pass over the English posts."""
    return m.all_entity_mentions(_english(spark, tables), _dictionary(spark, tables))


def distinct_urls_per_post(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (status id, URL) pairs over every post, any language."""
    return m.distinct_urls_per_post(_statuses(spark, tables))


def emoji_counts_per_post(spark: SparkSession, tables: str) -> DataFrame:
    """How often each emoji label occurs per status id."""
    return m.emoji_counts_per_post(_english(spark, tables), _dictionary(spark, tables))


def _write_and_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def emoji_annotation(spark: SparkSession, tables: str) -> DataFrame:
    """Annotated English posts, written as a table and read back."""
    df = m.emoji_annotation(_english(spark, tables), _dictionary(spark, tables))
    return _write_and_read(spark, df, "emoji-annotation")


def post_entities(spark: SparkSession, tables: str) -> DataFrame:
    """English posts with their entity arrays, written as a table and read back."""
    df = m.post_entities(_english(spark, tables), _dictionary(spark, tables))
    return _write_and_read(spark, df, "post-entities")


# --- the dictionary -----------------------------------------------------------

def emoji_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """The code-point dictionary built from the emoji catalog."""
    return build_dictionary(_catalog(spark, tables))


def emoji_dictionary_compat(spark: SparkSession, tables: str) -> DataFrame:
    """The dictionary under the legacy rule: sequences keyed by their first code point."""
    return build_dictionary(_catalog(spark, tables), compat=True)


def emoji_dictionary_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog entries left out of the dictionary, with the reason."""
    return rejects(_catalog(spark, tables))


# --- windows and rankings -----------------------------------------------------

def windowed_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Mentions per one-second window, kind and key."""
    return tr.all_windowed_counts(_statuses(spark, tables), _dictionary(spark, tables))


def ranked_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every window's counts per kind, ranked without ties."""
    return tr.ranked_counts(_statuses(spark, tables), _dictionary(spark, tables))


def top_k_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The five leading keys per window and kind."""
    return tr.top_k_counts(_statuses(spark, tables), _dictionary(spark, tables))


def trending_hashtags(spark: SparkSession, tables: str) -> DataFrame:
    """Top five hashtags per one-second window."""
    return tr.trending_hashtags(_statuses(spark, tables))


def trending_hashtags_multilang(spark: SparkSession, tables: str) -> DataFrame:
    """Top five hashtags per second over English and Spanish posts together."""
    return tr.trending_hashtags(_statuses(spark, tables), langs=("en", "es"))


def trending_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Top five https URLs per one-second window."""
    return tr.trending_urls(_statuses(spark, tables))


def trending_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Top five link hosts per one-second window."""
    return tr.trending_domains(_statuses(spark, tables))


def trending_photo_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Top five photo hosts per one-second window."""
    return tr.trending_photo_hosts(_statuses(spark, tables))


def trending_emoji(spark: SparkSession, tables: str) -> DataFrame:
    """Top five emoji labels per one-second window."""
    return tr.trending_emoji(_statuses(spark, tables), _dictionary(spark, tables))


def trending_domains_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Top five hosts per second under the legacy rules (posts without a host rank as '')."""
    return tr.trending_compat(_statuses(spark, tables), None, "domain")


def trending_emoji_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Top five emoji per second under the legacy rules (posts without emoji rank as '')."""
    return tr.trending_compat(_statuses(spark, tables), _dictionary(spark, tables, True), "emoji")


def sliding_hashtag_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Hashtag counts in 60-second windows sliding by one second."""
    return tr.sliding_hashtag_counts(_statuses(spark, tables))


def sliding_trending_hashtags(spark: SparkSession, tables: str) -> DataFrame:
    """Top five hashtags per 60-second sliding window."""
    return tr.sliding_trending_hashtags(_statuses(spark, tables))


def trending_hashtags_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Top five hashtags per minute of posting time, however late a post arrived."""
    return tr.trending_hashtags_event_time(_statuses(spark, tables))


def minute_trend_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per minute: the top five of every kind with the minute's post count."""
    return tr.minute_trend_report(_statuses(spark, tables), _dictionary(spark, tables))


def rising_entities(spark: SparkSession, tables: str) -> DataFrame:
    """The five keys per kind and ten minutes that gained most over the ten minutes before."""
    return tr.rising_entities(_statuses(spark, tables), _dictionary(spark, tables))


def entity_reach(spark: SparkSession, tables: str) -> DataFrame:
    """How many accounts and posts stand behind every key."""
    return tr.entity_reach(_statuses(spark, tables), _dictionary(spark, tables))


def repost_reach(spark: SparkSession, tables: str) -> DataFrame:
    """How far each reposted post spread."""
    return tr.repost_reach(_statuses(spark, tables))


def approx_distinct_keys_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct keys per minute and kind, from HLL sketches."""
    return tr.approx_distinct_keys_per_window(_statuses(spark, tables), _dictionary(spark, tables))


# --- volume, leaderboards and counters ----------------------------------------

def _volume(spark: SparkSession, tables: str) -> DataFrame:
    return acc.post_volume(_english(spark, tables))


def _top(spark: SparkSession, tables: str) -> DataFrame:
    return tr.top_k_counts(_statuses(spark, tables), _dictionary(spark, tables))


def post_volume(spark: SparkSession, tables: str) -> DataFrame:
    """English posts per one-second window."""
    return _volume(spark, tables)


def post_volume_zero_filled(spark: SparkSession, tables: str) -> DataFrame:
    """English posts per second as a gap-free series."""
    return acc.zero_filled_volume(_volume(spark, tables))


def observed_time(spark: SparkSession, tables: str) -> DataFrame:
    """First and last window with an English post and the seconds between, inclusive."""
    return acc.observed_time(_volume(spark, tables))


def leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Per kind and key, the sum of its counts over the windows where it made the top five."""
    return acc.leaderboard(_top(spark, tables))


def leaderboard_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Per kind and key, its exact number of mentions."""
    return acc.leaderboard_exact(
        m.all_entity_mentions(_english(spark, tables), _dictionary(spark, tables)))


def leaderboard_top_n(spark: SparkSession, tables: str) -> DataFrame:
    """The ten leading keys of each leaderboard."""
    return acc.leaderboard_top_n(acc.leaderboard(_top(spark, tables)), 10)


def _volume_and_top(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return tr.split_posts(tr.ranked_with_posts(_statuses(spark, tables), _dictionary(spark, tables)))


def totals(spark: SparkSession, tables: str) -> DataFrame:
    """The seven counters: posts, observed seconds and one per tracker."""
    return acc.totals(*_volume_and_top(spark, tables))


def running_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each kept top-five row with its key's leaderboard value after that window."""
    return acc.running_counts(_top(spark, tables))


def running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The seven counters after each window holding a post."""
    return acc.running_totals(*_volume_and_top(spark, tables))


def counter_increments(spark: SparkSession, tables: str) -> DataFrame:
    """What each window adds to each tracker counter."""
    return acc.counter_increments(_top(spark, tables))


def _compat_top(spark: SparkSession, tables: str) -> DataFrame:
    return tr.compat_top_k(_statuses(spark, tables), _dictionary(spark, tables, compat=True))


def _compat_volume_and_top(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    ranked = tr.compat_top_k(_statuses(spark, tables), _dictionary(spark, tables, compat=True),
                             with_post=True)
    ensure_checkpoint_dir(spark)
    return tr.split_posts(ranked.checkpoint())


def counter_increments_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Per-window counter additions under the legacy assignment rule."""
    volume, top = _compat_volume_and_top(spark, tables)
    return acc.counter_increments_compat(top, volume)


def totals_compat(spark: SparkSession, tables: str) -> DataFrame:
    """The seven counters with the legacy tracker arithmetic."""
    volume, top = _compat_volume_and_top(spark, tables)
    return acc.totals_from_increments(volume, acc.counter_increments_compat(top, volume))


def leaderboard_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Leaderboards under the legacy rules (empty keys take places, then are dropped)."""
    return acc.leaderboard(_compat_top(spark, tables))


# --- loading and ingestion ----------------------------------------------------

def load_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Statuses read with the declared schema and written as the posts table."""
    prepare(spark)
    return write_posts(spark, table(tables, "statuses"), new_run_dir(spark, "posts"))


def _ingest(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    run = new_run_dir(spark, "ingest")
    lines = ld.read_landed_lines(spark, table(tables, "landed_lines"))
    return ld.ingest_landed(spark, lines, f"{run}/posts", f"{run}/quarantine")


def ingest_landed_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Landed JSON lines accepted as posts."""
    return _ingest(spark, tables)[0]


def quarantine_landed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Landed JSON lines rejected by ingestion, with the reason."""
    return _ingest(spark, tables)[1]


# --- the collector and its store ----------------------------------------------

def _collect(spark: SparkSession, tables: str, statuses: DataFrame | None = None,
             k: int | None = 5, kinds=m.KINDS, base: DataFrame | None = None) -> TrendStore:
    prepare(spark)
    store = TrendStore(spark, new_run_dir(spark, "store"), k=k, kinds=kinds).create(base)
    dictionary = store.dictionary(_catalog(spark, tables))
    statuses = _statuses(spark, tables) if statuses is None else statuses
    collect_batch(store, statuses, dictionary)
    return store


def collect_trends_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The collector replayed over the whole statuses table as one batch."""
    return _collect(spark, tables).board()


def collect_trends_all_records(spark: SparkSession, tables: str) -> DataFrame:
    """The collector with the per-window cut off: leaderboards hold exact totals."""
    return _collect(spark, tables, k=None).board()


def collect_trends_selected_kinds(spark: SparkSession, tables: str) -> DataFrame:
    """The collector with only the hashtag and URL trackers switched on."""
    return _collect(spark, tables, kinds=("hashtag", "url")).board()


def collect_trends_from_landed(spark: SparkSession, tables: str) -> DataFrame:
    """The collector over raw landed JSON lines: ingestion, quarantine, then the store."""
    posts, _ = _ingest(spark, tables)
    return _collect(spark, tables, statuses=ld.landed_as_statuses(posts)).board()


def _board_entries(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(schemas.BOARD_ENTRIES).parquet(table(tables, "board_entries"))


def merge_board_store(spark: SparkSession, tables: str) -> DataFrame:
    """Existing board entries plus the trends of all statuses, applied once."""
    return _collect(spark, tables, base=_board_entries(spark, tables)).board()


def store_top_n_entries(spark: SparkSession, tables: str) -> DataFrame:
    """The ten leading entries of each leaderboard cache of the merged store."""
    return store_top_n(merge_board_store(spark, tables), 10)


# --- snapshots and published tables --------------------------------------------

def _write_snapshots(spark: SparkSession, ranked: DataFrame) -> tuple[DataFrame, str]:
    """Write the lines once as a table, then the text outputs from that table."""
    run = new_run_dir(spark, "snapshots")
    snap.snapshot_lines(ranked).write.mode("errorifexists").parquet(f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    snap.write_lines(lines, f"{run}/text")
    return lines, f"{run}/text"


def write_window_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Full per-window rankings written as text; returns the lines written."""
    ranked = tr.ranked_counts(_statuses(spark, tables), _dictionary(spark, tables))
    return _write_snapshots(spark, ranked)[0]


def write_window_snapshots_compat(spark: SparkSession, tables: str) -> DataFrame:
    """As :func:`write_window_snapshots`, under the literal rules (empty keys ranked)."""
    ranked = tr.compat_top_k(_statuses(spark, tables), _dictionary(spark, tables, compat=True), k=None)
    return _write_snapshots(spark, ranked)[0]


def snapshot_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the full rankings as text and read them back into counts."""
    ranked = tr.ranked_counts(_statuses(spark, tables), _dictionary(spark, tables))
    lines, path = _write_snapshots(spark, ranked)
    return snap.roundtrip_counts(snap.read_snapshots(spark, path), lines)


def publish_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Window counts published to a table partitioned by batch, read back."""
    counts = tr.all_windowed_counts(_statuses(spark, tables), _dictionary(spark, tables))
    return publish(spark, counts, new_run_dir(spark, "published"), batch_id=0)


