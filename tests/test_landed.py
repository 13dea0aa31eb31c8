"""Landed-line ingestion against a brute-force parse with Python's json module."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendwell.sources.landed import accepted_posts, parse_landed, quarantined_lines, read_landed_lines

from conftest import tables


def _digits(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int) and 0 <= v < 2 ** 63:
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]{1,19}", v) and int(v) < 2 ** 63:
        return int(v)
    return None


def _text(v):
    if v is None:
        return None
    if not isinstance(v, str):
        return json.dumps(v, separators=(",", ":"))
    return v.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _reject(token):
    raise ValueError(f"not standard JSON: {token}")


def brute(payload: str):
    if re.fullmatch(r"\s*", payload):
        return "blank", None
    try:
        obj, end = json.JSONDecoder(parse_constant=_reject).raw_decode(payload.strip())
        if end != len(payload.strip()) or not isinstance(obj, dict):
            return "malformed", None
    except ValueError:
        return "malformed", None
    if "delete" in obj or "limit" in obj:
        return "notice", None
    pid = _digits(obj.get("id"))
    if pid is None and isinstance(obj.get("id_str"), str):
        pid = _digits(obj["id_str"])
    ts = _digits(obj.get("timestamp_ms"))
    if pid is None or ts is None:
        return "no_id", None
    user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
    return None, (pid, ts, obj.get("created_at"), obj.get("lang"), _text(obj.get("text")),
                  _digits(user.get("id")))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_ingestion_matches_brute_force(spark, dataset):
    path = f"{tables(dataset)}/landed_lines.parquet"
    parsed = parse_landed(read_landed_lines(spark, path)).withColumn("ms", F.unix_millis("ts"))
    got = {(r.file_name, r.line_no): r for r in parsed.collect()}
    src = pd.read_parquet(path)
    assert len(got) == len(src)
    for row in src.itertuples():
        reason, fields = brute(row.payload)
        g = got[(row.file_name, row.line_no)]
        assert g.reason == reason, row.payload
        if fields:
            pid, ts, created, lang, text, user = fields
            assert (g.post_id, g.ms, g.created_at, g.lang, g.text, g.user_id) == (
                pid, ts, created, lang, text, user), row.payload


def test_accepted_and_quarantined_partition_the_input(spark):
    path = f"{tables('odd')}/landed_lines.parquet"
    parsed = parse_landed(read_landed_lines(spark, path))
    acc, quar = accepted_posts(parsed), quarantined_lines(parsed)
    keys = acc.select("file_name", "line_no").unionByName(quar.select("file_name", "line_no"))
    lines = read_landed_lines(spark, path).select("file_name", "line_no")
    assert keys.exceptAll(lines).count() == 0 and lines.exceptAll(keys).count() == 0


def test_made_up_lines(spark):
    # Made-up payloads covering each reason and the surrogate repair.
    rows = [
        ('{"id": 1, "timestamp_ms": "1000", "text": "a\\ud83d\\ude00b \\ud83d"}', None),
        ('{"id": "2", "timestamp_ms": "1000"} trailing', "malformed"),
        ('{"id": 3, "timestamp_ms": "1000"}{"id": 4}', "malformed"),
        ('{"id": 5, "te', "malformed"),
        ('[1]', "malformed"),
        ('   ', "blank"),
        ('{"delete": {"status": {"id": 1}}}', "notice"),
        ('{"id": 1.5, "timestamp_ms": "1000"}', "no_id"),
        ('{"id": 1.5, "id_str": "77", "timestamp_ms": "1000"}', None),
        ('{"id": 6, "text": "literal \\\\ud83d stays"}', "no_id"),
        ('{"id": 7, "timestamp_ms": "1000", "text": "literal \\\\ud83d stays"}', None),
        ("{'id': 8, 'timestamp_ms': '1000'}", "malformed"),
        ('{"id": 9, "timestamp_ms": "1000", "x": NaN}', "malformed"),
    ]
    df = spark.createDataFrame([("f", i, None, p) for i, (p, _) in enumerate(rows)],
                               "file_name string, line_no long, landed_at timestamp, payload string")
    got = {r.line_no: r for r in parse_landed(df).collect()}
    for i, (_, reason) in enumerate(rows):
        assert got[i].reason == reason, rows[i][0]
    assert got[0].text == "a\U0001F600b �"
    assert got[8].post_id == 77
    assert got[10].text == "literal \\ud83d stays"


def test_collector_over_landed_lines_equals_reference(spark, scratch):
    import duckdb

    from trendwell.plans import jobs
    from trendwell.plans import reference_sql as ref
    from trendwell.sources.landed import landed_as_statuses

    from compare import rows_of_duck, rows_of_spark, same_rows

    folder = tables("sf0.001")
    posts, _ = jobs._ingest(spark, folder)
    statuses_path = f"{scratch}/statuses.parquet"
    landed_as_statuses(posts).coalesce(1).write.parquet(statuses_path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW statuses AS SELECT * FROM read_parquet('{statuses_path}/*.parquet')")
    con.execute(f"CREATE VIEW emoji_catalog AS SELECT * FROM read_parquet('{folder}/emoji_catalog.parquet')")
    _, expected = rows_of_duck(con, ref.COLLECT_TRENDS_BATCH)
    ok, msg = same_rows(rows_of_spark(jobs.collect_trends_from_landed(spark, folder)), expected)
    assert ok, msg


def test_lines_that_are_not_one_status_are_rejected(spark):
    # Made-up lines: a notice whose value is null, text after the object, and a status.
    rows = [("f", 1, '{"id":1,"timestamp_ms":"1","limit":null}'), ("f", 2, '{"id":1,"timestamp_ms":"1"}] junk'),
            ("f", 3, '{"id":1,"timestamp_ms":"1"}')]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, payload string")
    from trendwell.sources.landed import parse_landed
    assert {r["line_no"]: r["reason"] for r in parse_landed(lines).collect()} == {1: "notice", 2: "malformed", 3: None}
