"""The command line lists and runs packaged jobs."""

import os

from stratum.__main__ import _jobs, main


def test_jobs_are_listed(capsys):
    assert main(["jobs"]) == 0
    out = capsys.readouterr().out
    assert "market_share:" in out and "ev_full_refresh:" in out
    assert "fresh_warehouse" not in _jobs()


def test_job_writes_to_a_new_folder(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    assert main(["job", "agg_type", "--tables", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["job", "no_such_job", "--tables", os.path.join(data_root, "sf0.001")]) == 2
