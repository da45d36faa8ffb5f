"""The command line lists the jobs and runs one, writing its result."""

from __future__ import annotations

from farebox.__main__ import main
from farebox.plans.registry import JOBS


def test_list_names_every_job(capsys):
    main(["--list"])
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_result(spark, sf0001, scratch_dir):
    out = scratch_dir + "/peak"
    main(["peak_hours", sf0001, "n=3", "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
