"""The command-line runner lists jobs and writes a job's result."""

from lakegate.__main__ import jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "access_summary" in out and "records_apply" in out
    assert "decided" not in jobs() and "catalog_after_day" in jobs()


def test_writes_a_result(spark, sf0001, scratch):
    out = f"{scratch}/summary"
    assert main(["access_summary", sf0001, "--out", out, "--master", spark.sparkContext.master]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["segment", "action", "requests", "allowed"] and got.count() > 0
