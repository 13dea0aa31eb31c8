"""trendwell: trend analytics over a stream of social-media posts, on Spark.

The library turns posts into entity mentions (hashtags, https URLs, link
hosts, photo hosts and emoji labels), counts them per time window, ranks each
window, and keeps cumulative leaderboards and global counters in tables that
other applications can read.  Batch jobs and Structured Streaming share the
same DataFrame operators, written with built-in Spark expressions.

Packages:

* ``trendwell.sources``   -- readers for posts, landed JSON lines, the emoji
  catalog and an existing board of leaderboards.
* ``trendwell.functions`` -- column expressions: token rules, URL and host
  patterns, emoji candidates and window bounds.
* ``trendwell.operators`` -- DataFrame -> DataFrame steps: filters, mention
  extraction, windowed counts, ranking, leaderboards and counters.
* ``trendwell.plans``     -- whole jobs: the collector and its store, reports.
* ``trendwell.sinks``     -- idempotent table writes and text snapshots.
* ``trendwell.streaming`` -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
