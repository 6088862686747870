"""Backfills, second streams, failed loads and other situations that must not lose rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from liftledger import jobs
from tests.conftest import data_dir
from tests.fixtures import frames


def _tables(store) -> dict:
    return {t: sorted(map(str, store.read(t, hidden=True).collect())) for t in ("campaigns", "sessions", "orders")}


def test_streams_read_a_folder_of_visit_files(spark):
    folder, parts = data_dir("sf0.001"), tempfile.mkdtemp(prefix="liftledger-folder-")
    for name in os.listdir(folder):
        if name != "visits.parquet":
            shutil.copy(os.path.join(folder, name), parts)
    spark.read.parquet(f"{folder}/visits.parquet").repartition(3).write.parquet(f"{parts}/visits.parquet")
    for job in (jobs.stream_channel_daily, jobs.stream_campaign_reach, jobs.ingest_stream):
        one, many = (sorted(map(str, job(spark, d).collect())) for d in (folder, parts))
        assert one and one == many


def test_attribution_coverage_adds_up_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = jobs.attribution_coverage(spark, data_dir("sf0.001")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert all(r["attributable"] + r["unmatched_paid"] == r["paid_visits"] for r in rows if r["paid_visits"])
