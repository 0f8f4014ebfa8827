"""The command line lists and runs jobs."""

from reelbase.__main__ import jobs, main


def test_list_and_run(spark, sf01, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "highest_roi" in capsys.readouterr().out
    assert main(["run", "highest_roi", sf01, "--show", "3"]) == 0
    assert "roi" in capsys.readouterr().out
    assert main(["run", "genre_counts", sf01, "--out", str(tmp_path / "g")]) == 0
    assert spark.read.parquet(str(tmp_path / "g")).count() > 0
    assert main(["run", "no_such_job", sf01]) == 2
