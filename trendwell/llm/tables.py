"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.session import new_run_dir

#: A table of at most this many bytes, written out, may be sent to every executor.
BROADCAST_BYTES = 32 << 20

#: Whole texts go to Python workers this many at a time.
TEXTS_PER_BATCH = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_texts(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``mapInArrow`` in batches of a few hundred rows.

    A batch is in memory several times, in the executor and in the worker, and Spark's usual ten thousand texts
    are too many.  The session keeps the setting, which must hold when the result is computed.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= TEXTS_PER_BATCH:
        conf.set(BATCH_SETTING, str(TEXTS_PER_BATCH))
    return df.mapInArrow(function, schema)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that no lost executor costs it."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for a broadcast join if all its values together are short enough; else the join shuffles."""
    written = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (written or 0) <= most_bytes else df


def without(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``df`` less the rows whose ``key`` is in ``ids``; rows without a key stay.

    Only the ids travel where they are few, so no text is shuffled.
    """
    gone = small(saved(ids.select(key).distinct(), "dropped"))
    return df.join(gone, key, "left_anti").select(df.columns)


def only(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``ids``; as in :func:`without`, no text is shuffled where they are few."""
    return df.join(small(saved(ids.select(key).distinct(), "chosen")), key, "left_semi").select(df.columns)
