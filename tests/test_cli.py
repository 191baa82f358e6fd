"""The command-line runner lists the jobs and runs one."""

from ledgerline.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(job_names()) >= 60


def test_runs_a_job_into_parquet(spark, root, tmp_path):
    out = str(tmp_path / "cheapest")
    assert main(["run", "cheapest_items", f"{root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 1
