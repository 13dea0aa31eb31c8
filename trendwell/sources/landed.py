"""Ingestion of landed JSON lines: accepted statuses and a quarantine.

A landed line is accepted when it is exactly one JSON object, is not a
delete or rate-limit notice, and carries a usable id (``id`` as a number or a
string of digits, else ``id_str`` as digits) and ``timestamp_ms`` as digits.
Every other line goes to the quarantine with the first reason that applies:
``blank``, ``malformed``, ``notice`` or ``no_id``.  Accepted and quarantined
lines together are exactly the input lines.

Parsing uses a declared schema.  The payload is wrapped in ``[...]`` and read
as an array of objects, so trailing text, a second object or a non-object
value makes the line malformed instead of being silently ignored.  Escapes of
unpaired UTF-16 surrogates are replaced by U+FFFD before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwell import schemas
from trendwell.sources.statuses import read_stream, required

DIGITS = r"\A[0-9]{1,19}\z"
BLANK = r"\A\s*\z"
_ESC_RUN = r"(?<!\\)((?:\\\\)*)"
_HIGH = r"\\u[dD][89abAB][0-9a-fA-F]{2}"
_LOW = r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"
LONE_HIGH = _ESC_RUN + _HIGH + r"(?!" + _LOW + r")"
LONE_LOW = _ESC_RUN + r"(?<!" + _HIGH + r")" + _LOW
REPLACEMENT_ESCAPE = r"$1\\uFFFD"

# Standard JSON only: Spark's reader would otherwise accept single quotes and
# NaN or Infinity tokens.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
               "allowNonNumericNumbers": "false"}


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed-lines table with its declared schema."""
    df = spark.read.schema(schemas.LANDED_LINES).parquet(path)
    return df.select(*[required(c) if c in schemas.LANDED_REQUIRED else F.col(c) for c in df.columns])


def read_landed_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream of arriving Parquet files."""
    return read_stream(spark, path, schemas.LANDED_LINES, max_files_per_trigger)


END_MARK = "end of payload"


def repair_surrogates(payload: Column) -> Column:
    """Replace escapes of unpaired UTF-16 surrogates with ``\\uFFFD``.

    Only payloads holding a surrogate escape at all go through the regexes.
    """
    fixed = F.regexp_replace(payload, LONE_HIGH, REPLACEMENT_ESCAPE)
    fixed = F.regexp_replace(fixed, LONE_LOW, REPLACEMENT_ESCAPE)
    return F.when(payload.rlike(r"\\u[dD][89a-fA-F]"), fixed).otherwise(payload)


def parse_landed(lines: DataFrame) -> DataFrame:
    """Every landed line with its parse: ``file_name, line_no, payload, reason`` and post fields.

    ``reason`` is null for accepted lines.
    """
    # The parser stops at the end of the array, so a last element shows that it got there.
    wrapped = F.concat(F.lit("["), repair_surrogates(F.col("payload")), F.lit(f',{{"id_str":"{END_MARK}"}}]'))
    parsed = lines.select(
        "file_name", "line_no", "payload",
        F.from_json(wrapped, T.ArrayType(schemas.LANDED_STATUS), STRICT_JSON).alias("_arr"))
    j = F.try_element_at(F.col("_arr"), F.lit(1))
    last = F.try_element_at(F.col("_arr"), F.lit(2))
    one_object = (F.size("_arr") == 2) & j.isNotNull() & F.coalesce(last["id_str"] == END_MARK, F.lit(False))
    # A notice is told by the member's name; its value may be null.
    members = F.when(F.col("payload").rlike('"(delete|limit)"'), F.json_object_keys(repair_surrogates(F.col("payload"))))
    notice = F.coalesce(F.arrays_overlap(members, F.array(F.lit("delete"), F.lit("limit"))), F.lit(False))
    id_from_id = F.when(j["id"].rlike(DIGITS), j["id"].try_cast("long"))
    id_from_str = F.when(j["id_str"].rlike(DIGITS), j["id_str"].try_cast("long"))
    post_id = F.coalesce(id_from_id, id_from_str)
    ts_ms = F.when(j["timestamp_ms"].rlike(DIGITS), j["timestamp_ms"].try_cast("long"))
    user_id = F.when(j["user"]["id"].rlike(DIGITS), j["user"]["id"].try_cast("long"))
    reason = (F.when(F.col("payload").rlike(BLANK), "blank")
              .when(F.col("_arr").isNull() | ~one_object, "malformed")
              .when(notice, "notice")
              .when(post_id.isNull() | ts_ms.isNull(), "no_id"))
    return parsed.select(
        "file_name", "line_no", "payload", reason.alias("reason"),
        post_id.alias("post_id"),
        F.timestamp_millis(ts_ms).alias("ts"),
        j["created_at"].alias("created_at"),
        j["lang"].alias("lang"),
        j["text"].alias("text"),
        user_id.alias("user_id"))


def accepted_posts(parsed: DataFrame) -> DataFrame:
    """Accepted lines as posts: ``file_name, line_no, post_id, ts, created_at, lang, text, user_id``."""
    return (parsed.where(F.col("reason").isNull())
            .select(*[f.name for f in schemas.INGESTED_POSTS.fields]))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines: ``file_name, line_no, reason, payload``."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "payload"))


def ingest_landed(spark: SparkSession, lines: DataFrame, posts_path: str,
                  quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` once, write accepted posts and the quarantine, read both back.

    The parse is written to a staging table first, so the JSON is parsed once
    for both outputs and their lineage is cut.  Output paths must not exist.
    """
    staging = posts_path.rstrip("/") + "._parsed"
    parse_landed(lines).write.mode("errorifexists").parquet(staging)
    parsed = spark.read.parquet(staging)
    accepted_posts(parsed).write.mode("errorifexists").parquet(posts_path)
    quarantined_lines(parsed).write.mode("errorifexists").parquet(quarantine_path)
    return (spark.read.schema(schemas.INGESTED_POSTS).parquet(posts_path),
            spark.read.schema(schemas.QUARANTINE).parquet(quarantine_path))


def landed_as_statuses(posts: DataFrame) -> DataFrame:
    """Ingested posts in the statuses shape the trackers read (arrival time as ``received_at``)."""
    return posts.select(F.col("post_id").alias("status_id"), F.col("ts").alias("received_at"),
                        "created_at", "lang", "user_id", F.lit(None).cast("string").alias("screen_name"),
                        "text", F.lit(None).cast("long").alias("retweet_of"))
