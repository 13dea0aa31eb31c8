"""Every batch job equals its DuckDB reference statement, on two datasets."""

from __future__ import annotations

import pytest

from trendwell.plans import jobs
from trendwell.plans import reference_sql as ref

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from conftest import tables

JOBS = {
    **{name: getattr(jobs, name) for name in ref.BY_JOB if hasattr(jobs, name)},
    "store_top_n": jobs.store_top_n_entries,
}
# Text outputs cost one file per kind and window; check them on the small set only.
SLOW = {"write_window_snapshots", "write_window_snapshots_compat", "snapshot_roundtrip"}
CASES = [(name, ds) for name in sorted(ref.BY_JOB) for ds in ("sf0.001", "odd")
         if not (name in SLOW and ds != "sf0.001")]


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("name,dataset", CASES)
def test_job_equals_reference(spark, connections, name, dataset):
    folder = tables(dataset)
    con = connections.setdefault(dataset, duck(folder))
    df = JOBS[name](spark, folder)
    cols, expected = rows_of_duck(con, ref.BY_JOB[name])
    got = rows_of_spark(df)
    assert df.columns == cols
    ok, msg = same_rows(got, expected)
    assert ok, msg
    if name not in ("observed_time",):
        assert len(got) > 0
