"""Row-wise streaming jobs: emoji annotation and landed-line ingestion.

Each micro-batch is written as partition ``batch_id`` of its output tables,
so a retried batch replaces its own rows, and the checkpoint makes a
restart resume after the last committed batch: no line is lost or
processed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendwell import schemas
from trendwell.operators.filters import filter_language
from trendwell.operators.mentions import emoji_annotation
from trendwell.sinks.tables import create_table, read_batches, write_batch
from trendwell.sources.catalog import EmojiDictionary
from trendwell.sources.files import landed_lines_of, number_lines
from trendwell.sources.landed import accepted_posts, parse_landed, quarantined_lines
from trendwell.streaming.collector import AVAILABLE_NOW

ANNOTATED = schemas.T.StructType([
    schemas.T.StructField("status_id", schemas.T.LongType()),
    schemas.T.StructField("received_at", schemas.T.TimestampType()),
    schemas.T.StructField("emoji", schemas.T.ArrayType(schemas.T.StringType())),
    schemas.T.StructField("emoji_text", schemas.T.StringType()),
])


def start_annotation(spark: SparkSession, statuses: DataFrame, dictionary: EmojiDictionary,
                     out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Annotate arriving English posts with their emoji labels into ``out_path``."""
    create_table(spark, out_path, ANNOTATED)

    def annotate(batch: DataFrame, batch_id: int) -> None:
        write_batch(emoji_annotation(batch, dictionary), out_path, batch_id)

    return (filter_language(statuses).writeStream.foreachBatch(annotate)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def read_annotation(spark: SparkSession, out_path: str) -> DataFrame:
    return read_batches(spark, out_path, ANNOTATED).drop("batch_id")


def start_ingest(spark: SparkSession, lines: DataFrame, out_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Parse arriving landed lines into ``<out>/posts`` and ``<out>/quarantine``.

    Each batch is parsed once into ``<out>/parsed`` and both outputs are
    derived from that partition.
    """
    _create_ingest_tables(spark, out_path)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(spark, batch, out_path, batch_id)

    return (lines.writeStream.foreachBatch(ingest)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def start_ingest_files(spark: SparkSession, files: DataFrame, root: str, out_path: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """As :func:`start_ingest`, over raw JSON-lines files arriving below ``root``.

    ``files`` comes from :func:`~trendwell.sources.files.read_landed_files_stream`;
    a file arrives whole in one micro-batch, so its lines are numbered there.
    """
    _create_ingest_tables(spark, out_path)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(spark, landed_lines_of(number_lines(batch), root), out_path, batch_id)

    return (files.writeStream.foreachBatch(ingest)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def _create_ingest_tables(spark: SparkSession, out_path: str) -> None:
    for name, schema in (("posts", schemas.INGESTED_POSTS), ("quarantine", schemas.QUARANTINE)):
        create_table(spark, f"{out_path}/{name}", schema)


def _ingest_batch(spark: SparkSession, lines: DataFrame, out_path: str, batch_id: int) -> None:
    write_batch(parse_landed(lines), f"{out_path}/parsed", batch_id)
    parsed = (spark.read.parquet(f"{out_path}/parsed")
              .where(F.col("batch_id") == batch_id).drop("batch_id"))
    write_batch(accepted_posts(parsed), f"{out_path}/posts", batch_id)
    write_batch(quarantined_lines(parsed), f"{out_path}/quarantine", batch_id)


def read_ingested(spark: SparkSession, out_path: str) -> tuple[DataFrame, DataFrame]:
    return (read_batches(spark, f"{out_path}/posts", schemas.INGESTED_POSTS).drop("batch_id"),
            read_batches(spark, f"{out_path}/quarantine", schemas.QUARANTINE).drop("batch_id"))
