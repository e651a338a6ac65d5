"""The command-line runner lists jobs, runs one, and stores a result without overwriting."""

from __future__ import annotations

import os
import tempfile

import pytest

from wavelens.__main__ import job_names, main
from wavelens.arguments import run_jobs_from_arguments


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "analytics_titles_per_year" in listed and "profile_waves" in listed
    assert listed == job_names()


def test_runs_and_stores(spark, sf0001, capsys):
    assert main(["employment_status_per_year", sf0001, "--rows", "5"]) == 0
    assert "respondants" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    assert main(["student_share_per_year", sf0001, "--out", out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(out).count() == 3
    with pytest.raises(Exception):
        main(["student_share_per_year", sf0001, "--out", out])


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/tmp"])


def test_job_parameters(spark, sf0001, capsys):
    assert main(["run_named_analysis", sf0001, "analysis=student_share_per_year", "--rows", "5"]) == 0
    assert "students" in capsys.readouterr().out


@pytest.mark.parametrize(
    "request_text,named",
    [
        ("no_such_job", "no_such_job"),
        ("run_named_analysis analysis=no_such_analysis", "no_such_analysis"),
        ("refresh_wave_profile year=soon", "soon"),
        ("refresh_wave_profile month=1", "month"),
        ("profile_waves waves=2019", "waves"),
    ],
)
def test_wrong_requests_are_named_before_any_job_runs(request_text, named):
    # Without a session, running the first request would fail in another way.
    with pytest.raises(ValueError, match=named):
        run_jobs_from_arguments(None, "/tmp", ["student_share_per_year", request_text])


def test_requests_return_ordered_lines(spark, sf0001):
    requests = ["run_named_analysis analysis=years_experience_per_type_of_role", "student_share_per_year"]
    lines = [(r.request, r.line) for r in run_jobs_from_arguments(spark, sf0001, requests).orderBy("request", "line_number").collect()]
    assert lines[0] == (0, "|year|years_professional_experience|with_analytics_title|without_analytics_title")
    assert [line.split("|")[:2] for i, line in lines if i == 1][1:] == [["0", "2017"], ["1", "2018"], ["2", "2019"]]
    assert lines[1][1].startswith("0|2019|")
