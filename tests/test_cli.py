"""The command-line runner writes a job's result."""

import os

from tests.conftest import data_dir
from vitrine.__main__ import available, main


def test_lists_jobs():
    names = set(available())
    assert {"weekly_best", "filter_products", "menu", "max_price"} <= names
    assert "clock" not in names


def test_runs_a_job_to_parquet(spark, scratch):
    out = os.path.join(scratch, "best")
    assert main(["weekly_best", data_dir("sf0.001"), "--as-of", "2026-07-01 00:00:00",
                 "--out", out]) == 0
    from vitrine import load_catalog
    from vitrine.operators import sales
    want = sales.weekly_best(load_catalog(spark, data_dir("sf0.001")), "2026-07-01 00:00:00")
    assert sorted(spark.read.parquet(out).collect()) == sorted(want.collect())
