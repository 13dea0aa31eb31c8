"""Line numbers of raw landed files, also when a file is split over tasks."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from trendwell.sources.files import read_landed_files
from trendwell.sources.landed import parse_landed

from conftest import tables


@pytest.fixture()
def landed_files(scratch):
    src = pd.read_parquet(os.path.join(tables("odd"), "landed_lines.parquet"))
    src = src.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    expected = []
    for name, group in src.groupby("file_name"):
        base = name.replace("/", "_")
        numbered = group.set_index("line_no").payload
        last = int(numbered.index.max())
        lines = [numbered.get(i, "") for i in range(1, last + 1)]
        with open(os.path.join(folder, base), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += [(base, i + 1, p) for i, p in enumerate(lines)]
    return folder, expected


@pytest.mark.parametrize("split_bytes", [None, "4096"])
def test_line_numbers(spark, landed_files, split_bytes):
    folder, expected = landed_files
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = read_landed_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r.file_name, r.line_no, r.payload) for r in rows)
    assert got == sorted(expected)
    assert all(r.landed_at is not None for r in rows)


def test_raw_files_parse_like_the_table(spark, landed_files):
    folder, expected = landed_files
    parsed = parse_landed(read_landed_files(spark, folder))
    assert parsed.count() == len(expected)
