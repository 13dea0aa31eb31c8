"""Window bounds and time parsing.

Windows are aligned to the epoch, so one-second and one-minute windows fall
on whole UTC seconds and minutes whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long tumbling window holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def second_window(ts: Column | str) -> Column:
    return window_start(ts, 1)


def minute_window(ts: Column | str) -> Column:
    return window_start(ts, 60)


def window_end(start: Column | str, seconds: int) -> Column:
    """End of the window that starts at ``start``."""
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(seconds * 1_000_000))


# Post time as sent by the stream connector, e.g. 'Mon Mar 02 14:10:13 +0000 2026'.
# The weekday is skipped because the parser cannot read it.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"
CREATED_AT_SHAPE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"


def posted_at(created_at: Column | str) -> Column:
    """Parse ``created_at`` in the connector's format; null for any other form."""
    col = _col(created_at)
    return F.when(col.rlike(CREATED_AT_SHAPE),
                  F.try_to_timestamp(F.substring(col, 5, 1000), F.lit(CREATED_AT_FORMAT)))
