"""The command-line runner lists jobs and prints a job's result."""

from ludex.__main__ import job_names, main
from tests.conftest import data_dir


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_developers_by_year" in listed and listed == job_names()
    assert not any(name.startswith("_") for name in listed)


def test_unknown_job_is_refused(capsys):
    assert main(["no_such_job", "/nowhere"]) == 2


def test_runs_a_job(spark, capsys):
    assert main(["genre_counts", data_dir("sf0.001"), "3"]) == 0
    assert "n_items" in capsys.readouterr().out
