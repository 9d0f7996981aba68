"""The command-line runner lists the jobs and writes a job's result for a given date."""

from __future__ import annotations

import os

from feedpulse.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs()) and "dimension_report" in listed and "streaming_feed_kpis" in listed


def test_runs_a_job_for_a_date(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "kpis")
    previous = spark.conf.get("feedpulse.run_date", None)
    try:
        assert main(["feed_kpis_yesterday", "--data-dir", data_dir, "--run-date", "2024-02-20", "--output", out]) == 0
    finally:
        if previous is None:
            spark.conf.unset("feedpulse.run_date")
        else:
            spark.conf.set("feedpulse.run_date", previous)
    row = spark.read.parquet(out).first()
    assert str(row["day"]) == "2024-02-19"
