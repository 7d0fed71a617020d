"""The command-line runner lists jobs and runs one."""

import pytest

from tillbook.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "topline_monthly" in out and "rfm_segments" in out
    assert len(out.strip().splitlines()) == len(job_names())


def test_runs_a_job_and_writes_it(spark, data_root, scratch, capsys):
    assert main(["dim_date", f"{data_root}/sf0.001", "--show", "2"]) == 0
    assert "dow_name_full" in capsys.readouterr().out
    assert main(["monthly_revenue", f"{data_root}/sf0.001", "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
