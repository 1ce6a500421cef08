"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from tillflow.__main__ import available_jobs, main


def test_lists_jobs_that_return_tables():
    jobs = available_jobs()
    assert {"daily_sales", "checkout_batch", "stream_checkout", "integrity_audit"} <= set(jobs)
    assert "apply_checkout_log" not in jobs


def test_writes_a_result(spark, data_dir):
    out = f"{tempfile.mkdtemp(prefix='tillflow-cli-')}/daily"
    assert main(["daily_sales", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
