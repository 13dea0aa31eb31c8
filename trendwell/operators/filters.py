"""Row filters that precede every tracker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_language(posts: DataFrame, langs: Sequence[str] = ("en",), col: str = "lang") -> DataFrame:
    """Keep posts whose language equals one of ``langs`` exactly.

    The match is case-sensitive; null languages and regional variants such
    as ``en-gb`` are dropped.  Catalyst pushes the predicate into the scan.
    """
    langs = list(langs)
    cond = F.col(col) == langs[0] if len(langs) == 1 else F.col(col).isin(langs)
    return posts.where(cond)
