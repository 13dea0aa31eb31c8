"""Builders of small input tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trendwell import schemas

T0 = dt.datetime(2026, 3, 2, 14, 0, 0)


def statuses(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Statuses from ``(second, lang, text)`` rows; ids follow the row order.

    Every post built here is made up for the tests.
    """
    data = [(i + 1, T0 + dt.timedelta(seconds=s, microseconds=1000 * i), None, lang, 7, "someone",
             text, None) for i, (s, lang, text) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.STATUSES)


def catalog(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Emoji catalog from ``(unified, name)`` rows, numbered in order."""
    return spark.createDataFrame([(i, u, n, None, None) for i, (u, n) in enumerate(rows)],
                                 schemas.EMOJI_CATALOG)


# A small emoji catalog made up for the tests.  The last three rows exercise a
# keycap sequence, a joiner sequence that redefines U+2764 under the compat
# rule, and a row without a name.
FIXTURE_CATALOG = [
    ("2702", "BLACK SCISSORS"),
    ("2764", "HEAVY BLACK HEART"),
    ("2600-FE0F", "BLACK SUN WITH RAYS"),
    ("2615", "HOT BEVERAGE"),
    ("26BD", "SOCCER BALL"),
    ("2728", "SPARKLES"),
    ("1F60B", "FACE SAVOURING DELICIOUS FOOD"),
    ("1F603", "SMILING FACE WITH OPEN MOUTH"),
    ("1F4CB", "CLIPBOARD"),
    ("1F44C", "OK HAND SIGN"),
    ("0023-20E3", "HASH KEY"),
    ("2764-FE0F-200D-1F525", "HEART ON FIRE"),
    ("2640", None),
]
