"""Approximate distinct keys stay within 5% of the exact numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendwell.functions.time import window_start
from trendwell.plans import jobs
from trendwell.plans import trends as tr

from conftest import tables


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_estimates_within_five_percent(spark, dataset):
    folder = tables(dataset)
    estimate = jobs.approx_distinct_keys_per_window(spark, folder)
    mentions = tr.entity_mentions(jobs._statuses(spark, folder), jobs._dictionary(spark, folder))
    exact = (mentions.groupBy(window_start("received_at", 60).alias("window_start"), "kind")
             .agg(F.countDistinct("key").alias("exact")))
    joined = estimate.join(exact, ["window_start", "kind"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("distinct_keys").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("distinct_keys") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05
