"""History builds, increments and their replay, range reads, CSV loads and repairs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from liftledger import jobs, schemas
from liftledger.sources.csv_io import read_csv, write_csv
from liftledger.sources.tables import InputTables
from tests.conftest import data_dir


def _root(tag: str) -> str:
    return tempfile.mkdtemp(prefix=f"liftledger-{tag}-")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_range_read_prunes_day_partitions(spark):
    folder = data_dir("sf0.001")
    root = _root("range")
    got = jobs.read_sessions_range(spark, folder, "2025-06-01", "2025-06-07", root)
    want = InputTables(spark, folder).sessions.where(F.to_date("timestamp").between("2025-06-01", "2025-06-07"))
    assert _rows(got) == _rows(want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(session_date" in plan and "session_date#" in plan


def test_csv_keeps_text_exactly(spark):
    # Made-up names with commas, quotes, a line break, an en dash, CJK and emoji.
    names = ['He said "hi", ok – Zürich 東京 🎉', "", None, "line1\nline2", "  padded  "]
    rows = [(f"CMP{i:04d}", "email", n, None, None, 0.1, None, None) for i, n in enumerate(names, start=1)]
    import datetime as dt
    rows = [(a, b, c, dt.date(2025, 1, 1), dt.date(2025, 1, 2), e, f, g) for a, b, c, _, _, e, f, g in rows]
    df = spark.createDataFrame(rows, schemas.CAMPAIGNS)
    path = os.path.join(_root("text"), "campaigns")
    assert write_csv(df, path, "campaigns") == len(names)
    back = read_csv(spark, path, "campaigns")
    assert _rows(back.select("campaign_id", "campaign_name")) == _rows(df.select("campaign_id", "campaign_name"))


def test_repair_keeps_one_row_per_id(spark):
    folder = data_dir("odd")
    t = InputTables(spark, folder)
    out = {r["table_name"]: r for r in jobs.dedupe_stored_tables(spark, folder, _root("repair")).collect()}
    assert out["sessions"]["rows_before"] == t.sessions.count()
    assert out["sessions"]["rows_after"] == t.sessions.select("session_id").distinct().count()
    assert out["purchases"]["rows_after"] == t.purchases.select("order_id").distinct().count()


def test_default_range_is_last_thirty_stored_days(spark):
    import datetime as dt

    folder = data_dir("sf0.001")
    got = jobs.read_sessions_range(spark, folder, root=_root("default-range"))
    sessions = InputTables(spark, folder).sessions
    last = sessions.agg(F.max(F.to_date("timestamp"))).first()[0]
    want = sessions.where(F.to_date("timestamp").between(last - dt.timedelta(days=29), last))
    assert _rows(got) == _rows(want)


def test_csv_export_text_format(spark):
    folder = data_dir("sf0.001")
    out = os.path.join(_root("format"), "csv")
    jobs.export_tables_csv(spark, folder, out)
    parts = sorted(p for p in os.listdir(os.path.join(out, "sessions")) if p.endswith(".csv"))
    with open(os.path.join(out, "sessions", parts[0]), encoding="utf-8") as fh:
        header, first = fh.readline().rstrip("\n"), fh.readline().rstrip("\n")
    assert header == ",".join(schemas.columns("sessions"))
    fields = first.split(",")
    assert len(fields[1]) == 19 and fields[1][4] == "-" and fields[1][13] == ":"
    assert fields[5] in ("True", "False")
