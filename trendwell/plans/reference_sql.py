"""Reference SQL for the jobs in :mod:`trendwell.plans.jobs`, written for DuckDB.

Each constant states in plain SQL what one job returns, over the input
tables registered as views under their own names (``statuses``,
``emoji_catalog``, ``board_entries``).  The tests run these statements in
DuckDB and compare their rows with the Spark jobs; they are an independent
second implementation, not used by the jobs themselves.

Conventions: timestamps are returned as UTC without a zone, counts as
BIGINT and ranks as INTEGER; strings order by code point (byte order).
"""

# Shared building blocks (CTE bodies) -------------------------------------------

_URL = r"(?i:https?|ftp|gopher|telnet|file):(?://|\\)+[A-Za-z0-9_#$%&()+,./:;<=?@\\~-]*"
_HOST = r"^[A-Za-z]+://(?:[^/?#@]*@)?([^/?#:]*)"

_STATUSES = """
  SELECT status_id, timezone('UTC', received_at) AS received_at, created_at, lang, user_id,
         screen_name, text, retweet_of
  FROM statuses"""

_ENGLISH = f"english AS (SELECT * FROM ({_STATUSES}) s WHERE lang = 'en')"

_HASHTAGS = """hashtags AS (
  SELECT status_id, received_at, 'hashtag' AS kind, tok AS key
  FROM (SELECT status_id, received_at, unnest(string_split(coalesce(text, ''), ' ')) AS tok FROM english)
  WHERE starts_with(tok, '#'))"""

_URLS = f"""urls AS (
  SELECT status_id, received_at, unnest(regexp_extract_all(coalesce(text, ''), '{_URL}')) AS url
  FROM english)"""

_SECURE = """secure AS (
  SELECT status_id, received_at, 'url' AS kind, url AS key FROM urls WHERE starts_with(url, 'https'))"""

_DOMAINS = f"""domains AS (
  SELECT status_id, received_at, 'domain' AS kind, regexp_extract(url, '{_HOST}', 1) AS key
  FROM urls WHERE regexp_extract(url, '{_HOST}', 1) <> '')"""

_PHOTOS = """photos AS (
  SELECT status_id, received_at, 'photo' AS kind, key FROM domains
  WHERE contains(key, 'instagram') OR contains(key, 'pic.twitter.com'))"""


def _dictionary(name: str, unit: str, max_cp: int) -> str:
    return f"""{name} AS (
  SELECT cp, max(entry_no) AS entry_no, arg_max(name, entry_no) AS name,
         '&' || replace(arg_max(name, entry_no), ' ', '-') AS label
  FROM (SELECT entry_no, name, u, CASE WHEN regexp_full_match(u, '[0-9A-Fa-f]{{1,6}}')
                                       THEN TRY_CAST('0x' || u AS BIGINT) END AS cp
        FROM (SELECT entry_no, name, {unit} AS u FROM emoji_catalog))
  WHERE name IS NOT NULL AND cp IS NOT NULL AND cp <= 1114111 AND cp <= {max_cp}
  GROUP BY cp)"""


_DICT = _dictionary("dict", "regexp_replace(unified, '(?i)-FE0F$', '')", 1114111)
_DICT_COMPAT = _dictionary("dict", "split_part(unified, '-', 1)", 65535)
_DICT_COMPAT_FULL = _dictionary("dict", "split_part(unified, '-', 1)", 1114111)

_CHARS = """english_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM english),
chars AS (
  SELECT status_id, received_at, rid, unnest(string_split(coalesce(text, ''), '')) AS ch,
         generate_subscripts(string_split(coalesce(text, ''), ''), 1) AS pos
  FROM english_rows)"""

_EMOJI = """emoji AS (
  SELECT c.status_id, c.received_at, c.rid, c.pos, 'emoji' AS kind, d.label AS key
  FROM chars c JOIN dict d ON unicode(c.ch) = d.cp)"""

_MENTIONS = """mentions AS (
  SELECT status_id, received_at, kind, key FROM hashtags
  UNION ALL SELECT status_id, received_at, kind, key FROM emoji
  UNION ALL SELECT status_id, received_at, kind, key FROM secure
  UNION ALL SELECT status_id, received_at, kind, key FROM domains
  UNION ALL SELECT status_id, received_at, kind, key FROM photos)"""

_ALL = ",\n".join([_ENGLISH, _HASHTAGS, _URLS, _SECURE, _DOMAINS, _PHOTOS, _DICT, _CHARS, _EMOJI,
                   _MENTIONS])

_COUNTS = """counts AS (
  SELECT date_trunc('second', received_at) AS window_start,
         date_trunc('second', received_at) + INTERVAL 1 SECOND AS window_end,
         kind, key, count(*)::BIGINT AS n
  FROM mentions GROUP BY ALL)"""

_RANKED = """ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY window_start, kind ORDER BY n DESC, key))::INTEGER AS rank
  FROM counts)"""

_TOP = "top AS (SELECT * FROM ranked WHERE rank <= 5)"

_VOLUME = """volume AS (
  SELECT date_trunc('second', received_at) AS window_start, count(*)::BIGINT AS n
  FROM english GROUP BY 1)"""

_TOP_ALL = ",\n".join([_ALL, _COUNTS, _RANKED, _TOP, _VOLUME])


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


def _trending(source: str) -> str:
    return f"""SELECT window_start, window_start + INTERVAL 1 SECOND AS window_end, key, n,
       (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, key))::INTEGER AS rank
FROM (SELECT date_trunc('second', received_at) AS window_start, key, count(*)::BIGINT AS n
      FROM {source} GROUP BY ALL)
QUALIFY rank <= 5"""


# Posts and mentions -----------------------------------------------------------

ENGLISH_POSTS = _with(_ENGLISH) + "SELECT * FROM english"

HASHTAG_MENTIONS = _with(_ENGLISH, _HASHTAGS) + "SELECT status_id, received_at, key FROM hashtags"

URL_MENTIONS = _with(_ENGLISH, _URLS) + "SELECT status_id, received_at, url AS key FROM urls"

SECURE_URL_MENTIONS = (_with(_ENGLISH, _URLS, _SECURE)
                       + "SELECT status_id, received_at, key FROM secure")

DOMAIN_MENTIONS = (_with(_ENGLISH, _URLS, _DOMAINS)
                   + "SELECT status_id, received_at, key FROM domains")

PHOTO_HOST_MENTIONS = (_with(_ENGLISH, _URLS, _DOMAINS, _PHOTOS)
                       + "SELECT status_id, received_at, key FROM photos")

EMOJI_MENTIONS = (_with(_ENGLISH, _DICT, _CHARS, _EMOJI)
                  + "SELECT status_id, received_at, key FROM emoji")

EMOJI_MENTIONS_COMPAT = (_with(_ENGLISH, _DICT_COMPAT, _CHARS, _EMOJI)
                         + "SELECT status_id, received_at, key FROM emoji")

ALL_ENTITY_MENTIONS = _with(_ALL) + "SELECT status_id, received_at, kind, key FROM mentions"

DISTINCT_URLS_PER_POST = f"""SELECT DISTINCT status_id, url
FROM (SELECT status_id, unnest(regexp_extract_all(coalesce(text, ''), '{_URL}')) AS url FROM statuses)"""

EMOJI_COUNTS_PER_POST = (_with(_ENGLISH, _DICT, _CHARS, _EMOJI)
                         + "SELECT status_id, key, count(*)::BIGINT AS n FROM emoji GROUP BY ALL")

_LABEL_LISTS = """labels AS (
  SELECT rid, list(key ORDER BY pos) AS emoji FROM emoji GROUP BY rid)"""

EMOJI_ANNOTATION = _with(_ENGLISH, _DICT, _CHARS, _EMOJI, _LABEL_LISTS) + """
SELECT e.status_id, e.received_at, coalesce(l.emoji, []::VARCHAR[]) AS emoji,
       coalesce(array_to_string(list_transform(l.emoji, lambda x: x || ' '), ''), '') AS emoji_text
FROM english_rows e LEFT JOIN labels l USING (rid)"""

POST_ENTITIES = _with(_ENGLISH, _DICT, _CHARS, _EMOJI, _LABEL_LISTS) + f"""
SELECT e.status_id, e.received_at,
       list_filter(string_split(coalesce(e.text, ''), ' '), lambda t: starts_with(t, '#')) AS hashtags,
       regexp_extract_all(coalesce(e.text, ''), '{_URL}') AS urls,
       list_filter(list_transform(regexp_extract_all(coalesce(e.text, ''), '{_URL}'),
                                  lambda u: regexp_extract(u, '{_HOST}', 1)), lambda h: h <> '') AS hosts,
       coalesce(l.emoji, []::VARCHAR[]) AS emoji
FROM english_rows e LEFT JOIN labels l USING (rid)"""

# The dictionary ---------------------------------------------------------------

EMOJI_DICTIONARY = (_with(_DICT)
                    + "SELECT cp::INTEGER AS cp, entry_no::INTEGER AS entry_no, name, label FROM dict")

EMOJI_DICTIONARY_COMPAT = (_with(_DICT_COMPAT_FULL)
                           + "SELECT cp::INTEGER AS cp, entry_no::INTEGER AS entry_no, name, label FROM dict")

EMOJI_DICTIONARY_REJECTS = """WITH c AS (
  SELECT entry_no, unified, name, regexp_replace(unified, '(?i)-FE0F$', '') AS u FROM emoji_catalog),
v AS (
  SELECT *, CASE WHEN regexp_full_match(u, '[0-9A-Fa-f]{1,6}') THEN TRY_CAST('0x' || u AS BIGINT) END AS cp
  FROM c),
f AS (SELECT *, name IS NOT NULL AND cp IS NOT NULL AND cp <= 1114111 AS valid FROM v),
w AS (SELECT *, max(CASE WHEN valid THEN entry_no END) OVER (PARTITION BY cp) AS latest FROM f)
SELECT entry_no::INTEGER AS entry_no, unified,
       CASE WHEN name IS NULL THEN 'null_name'
            WHEN regexp_full_match(u, '[0-9A-Fa-f]{1,6}(-[0-9A-Fa-f]{1,6})+') THEN 'sequence'
            WHEN NOT valid THEN 'bad_unified'
            WHEN entry_no < latest THEN 'overridden' END AS reason
FROM w
WHERE NOT valid OR entry_no < latest"""

# Windows and rankings ---------------------------------------------------------

WINDOWED_COUNTS = _with(_ALL, _COUNTS) + "SELECT * FROM counts"

RANKED_COUNTS = _with(_ALL, _COUNTS, _RANKED) + "SELECT * FROM ranked"

TOP_K_COUNTS = _with(_ALL, _COUNTS, _RANKED, _TOP) + "SELECT * FROM top"

TRENDING_HASHTAGS = _with(_ENGLISH, _HASHTAGS) + _trending("hashtags")

TRENDING_HASHTAGS_MULTILANG = _with(
    f"english AS (SELECT * FROM ({_STATUSES}) s WHERE lang IN ('en', 'es'))", _HASHTAGS
) + _trending("hashtags")

TRENDING_URLS = _with(_ENGLISH, _URLS, _SECURE) + _trending("secure")

TRENDING_DOMAINS = _with(_ENGLISH, _URLS, _DOMAINS) + _trending("domains")

TRENDING_PHOTO_HOSTS = _with(_ENGLISH, _URLS, _DOMAINS, _PHOTOS) + _trending("photos")

TRENDING_EMOJI = _with(_ENGLISH, _DICT, _CHARS, _EMOJI) + _trending("emoji")

_NO_HOST = f"""domains_compat AS (
  SELECT status_id, received_at, key FROM (
    SELECT status_id, received_at, hosts,
           unnest(CASE WHEN len(hosts) = 0 THEN [''] ELSE hosts END) AS key
    FROM (SELECT status_id, received_at,
                 list_filter(list_transform(regexp_extract_all(coalesce(text, ''), '{_URL}'),
                                            lambda u: regexp_extract(u, '{_HOST}', 1)), lambda h: h <> '') AS hosts
          FROM english)))"""

_NO_EMOJI = """emoji_compat AS (
  SELECT e.status_id, e.received_at, unnest(CASE WHEN l.emoji IS NULL THEN [''] ELSE l.emoji END) AS key
  FROM english_rows e LEFT JOIN labels l USING (rid))"""

TRENDING_DOMAINS_COMPAT = _with(_ENGLISH, _NO_HOST) + _trending("domains_compat")

TRENDING_EMOJI_COMPAT = (_with(_ENGLISH, _DICT_COMPAT, _CHARS, _EMOJI, _LABEL_LISTS, _NO_EMOJI)
                         + _trending("emoji_compat"))

SLIDING_HASHTAG_COUNTS = _with(_ENGLISH, _HASHTAGS) + """
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, key, sum(n)::BIGINT AS n
FROM (SELECT date_trunc('second', received_at) - to_seconds(o) AS window_start, key, n
      FROM (SELECT date_trunc('second', received_at) AS received_at, key, count(*) AS n
            FROM hashtags GROUP BY ALL),
           (SELECT unnest(generate_series(0, 59)) AS o))
GROUP BY ALL"""

SLIDING_TRENDING_HASHTAGS = f"""SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, key))::INTEGER AS rank
FROM ({SLIDING_HASHTAG_COUNTS})
QUALIFY rank <= 5"""

TRENDING_HASHTAGS_EVENT_TIME = _with(_ENGLISH) + r"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, key, n,
       (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, key))::INTEGER AS rank
FROM (SELECT date_trunc('minute', posted) AS window_start, tok AS key, count(*)::BIGINT AS n
      FROM (SELECT try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') AS posted,
                   unnest(string_split(coalesce(text, ''), ' ')) AS tok
            FROM english
            WHERE regexp_full_match(created_at,
                  '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}'))
      WHERE posted IS NOT NULL AND starts_with(tok, '#')
      GROUP BY ALL)
QUALIFY rank <= 5"""

MINUTE_TREND_REPORT = _with(_ALL) + """
SELECT c.window_start, c.window_start + INTERVAL 1 MINUTE AS window_end, c.kind,
       (row_number() OVER (PARTITION BY c.window_start, c.kind ORDER BY c.n DESC, c.key))::INTEGER AS rank,
       c.key, c.n, v.posts
FROM (SELECT date_trunc('minute', received_at) AS window_start, kind, key, count(*)::BIGINT AS n
      FROM mentions GROUP BY ALL) c
JOIN (SELECT date_trunc('minute', received_at) AS window_start, count(*)::BIGINT AS posts
      FROM english GROUP BY 1) v USING (window_start)
QUALIFY rank <= 5"""

# Volume, leaderboards and counters ----------------------------------------------

POST_VOLUME = _with(_ENGLISH, _VOLUME) + """
SELECT window_start, window_start + INTERVAL 1 SECOND AS window_end, n FROM volume"""

POST_VOLUME_ZERO_FILLED = _with(_ENGLISH, _VOLUME) + """
SELECT s.window_start, s.window_start + INTERVAL 1 SECOND AS window_end, coalesce(v.n, 0)::BIGINT AS n
FROM (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 SECOND)) AS window_start
      FROM volume) s
LEFT JOIN volume v USING (window_start)"""

OBSERVED_TIME = _with(_ENGLISH, _VOLUME) + """
SELECT min(window_start) AS first_window, max(window_start) AS last_window,
       (epoch(max(window_start)) - epoch(min(window_start)) + 1)::BIGINT AS seconds
FROM volume HAVING count(*) > 0"""

LEADERBOARD = _with(_TOP_ALL) + "SELECT kind, key, sum(n)::BIGINT AS n FROM top GROUP BY ALL"

LEADERBOARD_EXACT = _with(_ALL) + "SELECT kind, key, count(*)::BIGINT AS n FROM mentions GROUP BY ALL"

LEADERBOARD_TOP_N = f"""SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY n DESC, key))::INTEGER AS rank,
       key, n
FROM ({LEADERBOARD})
QUALIFY rank <= 10"""

_METRIC = """CASE kind WHEN 'hashtag' THEN 'HTAG' WHEN 'emoji' THEN 'EMOJI' WHEN 'url' THEN 'URL'
                  WHEN 'domain' THEN 'DOMAIN' WHEN 'photo' THEN 'PHOTO' END"""

_TOTALS_TAIL = """
SELECT m.metric, coalesce(v.value, 0)::BIGINT AS value
FROM (SELECT unnest(['TW', 'TI', 'HTAG', 'EMOJI', 'URL', 'DOMAIN', 'PHOTO']) AS metric) m
LEFT JOIN (
  SELECT 'TW' AS metric, sum(n) AS value FROM volume
  UNION ALL SELECT 'TI', epoch(max(window_start)) - epoch(min(window_start)) + 1 FROM volume
  UNION ALL SELECT metric, sum(value) FROM increments GROUP BY metric) v USING (metric)"""

COUNTER_INCREMENTS = _with(_TOP_ALL) + f"""
SELECT window_start, {_METRIC} AS metric, sum(n)::BIGINT AS value FROM top GROUP BY ALL"""

TOTALS = _with(_TOP_ALL, f"""increments AS (
  SELECT window_start, {_METRIC} AS metric, sum(n) AS value FROM top GROUP BY ALL)""") + _TOTALS_TAIL

RUNNING_COUNTS = _with(_TOP_ALL) + """
SELECT *, (sum(n) OVER (PARTITION BY kind, key ORDER BY window_start
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_n
FROM top"""

RUNNING_TOTALS = _with(_TOP_ALL) + f"""
, inc AS (SELECT window_start, {_METRIC} AS metric, sum(n) AS v FROM top GROUP BY ALL)
, firsts AS (SELECT min(window_start) AS first_window FROM volume)
SELECT v.window_start, m.metric,
       (CASE m.metric
          WHEN 'TW' THEN (SELECT sum(n) FROM volume v2 WHERE v2.window_start <= v.window_start)
          WHEN 'TI' THEN epoch(v.window_start) - epoch((SELECT first_window FROM firsts)) + 1
          ELSE coalesce((SELECT sum(i.v) FROM inc i
                         WHERE i.metric = m.metric AND i.window_start <= v.window_start), 0) END)::BIGINT AS value
FROM volume v, (SELECT unnest(['TW', 'TI', 'HTAG', 'EMOJI', 'URL', 'DOMAIN', 'PHOTO']) AS metric) m"""

_COMPAT_MENTIONS = ",\n".join([
    _ENGLISH, _HASHTAGS, _URLS, _SECURE, _DOMAINS, _PHOTOS, _NO_HOST,
    _DICT_COMPAT, _CHARS, _EMOJI, _LABEL_LISTS, _NO_EMOJI,
    """mentions AS (
  SELECT status_id, received_at, kind, key FROM hashtags
  UNION ALL SELECT status_id, received_at, 'emoji', key FROM emoji_compat
  UNION ALL SELECT status_id, received_at, kind, key FROM secure
  UNION ALL SELECT status_id, received_at, 'domain', key FROM domains_compat
  UNION ALL SELECT status_id, received_at, kind, key FROM photos)""",
    _COUNTS, _RANKED, _TOP, _VOLUME])

LEADERBOARD_COMPAT = _with(_COMPAT_MENTIONS) + """
SELECT kind, key, sum(n)::BIGINT AS n FROM top WHERE key <> '' GROUP BY ALL"""

COUNTER_INCREMENTS_COMPAT = _with(_COMPAT_MENTIONS) + f"""
, running AS (
  SELECT *, CASE WHEN key = '' THEN 0 ELSE
              sum(n) OVER (PARTITION BY kind, key ORDER BY window_start
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running
  FROM top)
, last AS (SELECT window_start, kind, arg_max(running, rank) AS value FROM running GROUP BY ALL)
SELECT v.window_start, {_METRIC.replace('kind', 'k.kind')} AS metric, coalesce(l.value, 0)::BIGINT AS value
FROM volume v
CROSS JOIN (SELECT unnest(['hashtag', 'emoji', 'url', 'domain', 'photo']) AS kind) k
LEFT JOIN last l ON l.window_start = v.window_start AND l.kind = k.kind"""

TOTALS_COMPAT = _with(_COMPAT_MENTIONS) + f"""
, running AS (
  SELECT *, CASE WHEN key = '' THEN 0 ELSE
              sum(n) OVER (PARTITION BY kind, key ORDER BY window_start
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running
  FROM top)
, increments AS (
  SELECT {_METRIC} AS metric, arg_max(running, rank) AS value FROM running GROUP BY window_start, kind)
""" + _TOTALS_TAIL

# The collector's store -------------------------------------------------------------

_CACHE = """CASE kind WHEN 'hashtag' THEN 'hashTag' WHEN 'emoji' THEN 'emojiTop' WHEN 'url' THEN 'URLTop'
                 WHEN 'domain' THEN 'DomainTop' WHEN 'photo' THEN 'PhotoTag' END"""


def _store(top: str, kinds: tuple[str, ...]) -> str:
    metrics = ", ".join(f"'{m}'" for m in ["TW", "TI"] + [
        {"hashtag": "HTAG", "emoji": "EMOJI", "url": "URL", "domain": "DOMAIN", "photo": "PHOTO"}[k]
        for k in kinds])
    kind_list = ", ".join(f"'{k}'" for k in kinds)
    return f"""
, board AS (SELECT kind, key, sum(n) AS n FROM {top} WHERE kind IN ({kind_list}) AND key <> '' GROUP BY ALL)
SELECT {_CACHE} AS cache, key AS entry_key, n::BIGINT AS entry_value FROM board
UNION ALL
SELECT 'Total', m.metric, coalesce(v.value, 0)::BIGINT
FROM (SELECT unnest([{metrics}]) AS metric) m
LEFT JOIN (
  SELECT 'TW' AS metric, sum(n) AS value FROM volume
  UNION ALL SELECT 'TI', epoch(max(window_start)) - epoch(min(window_start)) + 1 FROM volume
  UNION ALL SELECT {_METRIC} AS metric, sum(n) FROM board GROUP BY kind) v USING (metric)"""


_KINDS = ("hashtag", "emoji", "url", "domain", "photo")

COLLECT_TRENDS_BATCH = _with(_TOP_ALL) + _store("top", _KINDS)

COLLECT_TRENDS_ALL_RECORDS = _with(_TOP_ALL) + _store("ranked", _KINDS)

COLLECT_TRENDS_SELECTED_KINDS = _with(_TOP_ALL) + _store("top", ("hashtag", "url"))

MERGE_BOARD_STORE = f"""SELECT cache, entry_key, sum(entry_value)::BIGINT AS entry_value
FROM (SELECT cache, entry_key, entry_value FROM ({COLLECT_TRENDS_BATCH})
      UNION ALL
      SELECT DISTINCT ON (cache, entry_key) cache, entry_key, entry_value FROM board_entries)
GROUP BY ALL"""

STORE_TOP_N = f"""SELECT cache, (row_number() OVER (PARTITION BY cache ORDER BY entry_value DESC, entry_key))::INTEGER AS rank,
       entry_key, entry_value
FROM ({MERGE_BOARD_STORE})
WHERE cache <> 'Total'
QUALIFY rank <= 10"""

# Snapshots and published tables ---------------------------------------------------

WRITE_WINDOW_SNAPSHOTS = _with(_ALL, _COUNTS, _RANKED) + """
SELECT kind, window_start, rank, '(' || n || ',' || key || ')' AS line FROM ranked"""

WRITE_WINDOW_SNAPSHOTS_COMPAT = _with(_COMPAT_MENTIONS) + """
SELECT kind, window_start, rank, '(' || n || ',' || key || ')' AS line FROM ranked"""

SNAPSHOT_ROUNDTRIP = _with(_ALL, _COUNTS, _RANKED) + r"""
SELECT kind, window_start, rank, key, n FROM ranked r
WHERE NOT EXISTS (SELECT 1 FROM ranked b WHERE b.kind = r.kind AND b.window_start = r.window_start
                  AND (contains(b.key, chr(10)) OR contains(b.key, chr(13))))"""

PUBLISH_WINDOW_COUNTS = WINDOWED_COUNTS

LOAD_POSTS = """SELECT status_id AS post_id, timezone('UTC', received_at) AS ts, lang, text, user_id FROM statuses"""

RISING_ENTITIES = _with(_ALL) + """, tens AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start, kind, key, count(*)::BIGINT AS n FROM mentions GROUP BY ALL)
SELECT t.window_start, t.window_start + INTERVAL 10 MINUTE AS window_end, t.kind,
       (row_number() OVER (PARTITION BY t.window_start, t.kind ORDER BY t.n - coalesce(p.n, 0) DESC, t.key))::INTEGER AS rank,
       t.key, t.n, coalesce(p.n, 0)::BIGINT AS previous_n
FROM tens t LEFT JOIN tens p ON p.kind = t.kind AND p.key = t.key AND p.window_start + INTERVAL 10 MINUTE = t.window_start
WHERE t.n > coalesce(p.n, 0)
QUALIFY rank <= 5"""

ENTITY_REACH = _with(_ALL) + """, authors AS (SELECT DISTINCT status_id, received_at, user_id FROM english)
SELECT m.kind, m.key, count(DISTINCT a.user_id)::BIGINT AS accounts, count(DISTINCT m.status_id)::BIGINT AS posts,
       (SELECT count(*) FROM mentions x WHERE x.kind = m.kind AND x.key = m.key)::BIGINT AS mentions
FROM mentions m JOIN authors a USING (status_id, received_at)
GROUP BY m.kind, m.key"""

REPOST_REACH = _with(_ENGLISH) + f""", originals AS (
  SELECT status_id, received_at, text FROM ({_STATUSES}) s
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, text NULLS LAST) = 1)
SELECT r.retweet_of AS reposted_id, count(DISTINCT r.status_id)::BIGINT AS reposts, count(DISTINCT r.user_id)::BIGINT AS accounts,
       max(r.received_at) AS last_repost_at, any_value(o.received_at) AS received_at, any_value(o.text) AS text
FROM english r LEFT JOIN originals o ON o.status_id = r.retweet_of
WHERE r.retweet_of IS NOT NULL
GROUP BY r.retweet_of"""

BY_JOB = {
    "rising_entities": RISING_ENTITIES,
    "entity_reach": ENTITY_REACH,
    "repost_reach": REPOST_REACH,
    "english_posts": ENGLISH_POSTS,
    "hashtag_mentions": HASHTAG_MENTIONS,
    "url_mentions": URL_MENTIONS,
    "secure_url_mentions": SECURE_URL_MENTIONS,
    "domain_mentions": DOMAIN_MENTIONS,
    "photo_host_mentions": PHOTO_HOST_MENTIONS,
    "emoji_mentions": EMOJI_MENTIONS,
    "emoji_mentions_compat": EMOJI_MENTIONS_COMPAT,
    "all_entity_mentions": ALL_ENTITY_MENTIONS,
    "distinct_urls_per_post": DISTINCT_URLS_PER_POST,
    "emoji_counts_per_post": EMOJI_COUNTS_PER_POST,
    "emoji_annotation": EMOJI_ANNOTATION,
    "post_entities": POST_ENTITIES,
    "emoji_dictionary": EMOJI_DICTIONARY,
    "emoji_dictionary_compat": EMOJI_DICTIONARY_COMPAT,
    "emoji_dictionary_rejects": EMOJI_DICTIONARY_REJECTS,
    "windowed_counts": WINDOWED_COUNTS,
    "ranked_counts": RANKED_COUNTS,
    "top_k_counts": TOP_K_COUNTS,
    "trending_hashtags": TRENDING_HASHTAGS,
    "trending_hashtags_multilang": TRENDING_HASHTAGS_MULTILANG,
    "trending_urls": TRENDING_URLS,
    "trending_domains": TRENDING_DOMAINS,
    "trending_photo_hosts": TRENDING_PHOTO_HOSTS,
    "trending_emoji": TRENDING_EMOJI,
    "trending_domains_compat": TRENDING_DOMAINS_COMPAT,
    "trending_emoji_compat": TRENDING_EMOJI_COMPAT,
    "sliding_hashtag_counts": SLIDING_HASHTAG_COUNTS,
    "sliding_trending_hashtags": SLIDING_TRENDING_HASHTAGS,
    "trending_hashtags_event_time": TRENDING_HASHTAGS_EVENT_TIME,
    "minute_trend_report": MINUTE_TREND_REPORT,
    "post_volume": POST_VOLUME,
    "post_volume_zero_filled": POST_VOLUME_ZERO_FILLED,
    "observed_time": OBSERVED_TIME,
    "leaderboard": LEADERBOARD,
    "leaderboard_exact": LEADERBOARD_EXACT,
    "leaderboard_top_n": LEADERBOARD_TOP_N,
    "leaderboard_compat": LEADERBOARD_COMPAT,
    "totals": TOTALS,
    "totals_compat": TOTALS_COMPAT,
    "running_counts": RUNNING_COUNTS,
    "running_totals": RUNNING_TOTALS,
    "counter_increments": COUNTER_INCREMENTS,
    "counter_increments_compat": COUNTER_INCREMENTS_COMPAT,
    "load_posts": LOAD_POSTS,
    "collect_trends_batch": COLLECT_TRENDS_BATCH,
    "collect_trends_all_records": COLLECT_TRENDS_ALL_RECORDS,
    "collect_trends_selected_kinds": COLLECT_TRENDS_SELECTED_KINDS,
    "merge_board_store": MERGE_BOARD_STORE,
    "store_top_n": STORE_TOP_N,
    "write_window_snapshots": WRITE_WINDOW_SNAPSHOTS,
    "write_window_snapshots_compat": WRITE_WINDOW_SNAPSHOTS_COMPAT,
    "snapshot_roundtrip": SNAPSHOT_ROUNDTRIP,
    "publish_window_counts": PUBLISH_WINDOW_COUNTS,
}
