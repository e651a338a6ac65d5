"""One row per respondent is kept, and republished waves are compared id by id. All rows are made up for the tests."""

from __future__ import annotations

from wavelens.plans.resubmissions import changed_respondents, latest_submissions

SCHEMA = "Respondent bigint, Country string, Salary string, SubmittedAt string"


def test_latest_submission_is_kept(spark):
    raw = spark.createDataFrame(
        [
            (1, "A", "1", "2019-01-01 10:00:00"), (1, "B", "1", "2019-01-02 10:00:00"), (1, "B", "1", "2019-01-02 10:00:00"),
            (2, "A", "NA", "soon"), (2, "A", "5", None),  # Neither time can be read, and both rows have two answers or more.
            (3, "A", "", "2019-01-01 10:00:00"), (3, None, "7", "2019-01-01 10:00:00"),  # A tie, decided by the columns.
            (4, None, None, None),
        ],
        SCHEMA,
    )
    kept, aside = latest_submissions(raw)
    assert sorted(map(tuple, kept.collect())) == [
        (1, "B", "1", "2019-01-02 10:00:00", 1, 1),
        (2, "A", "NA", "soon", 0, 1),
        (3, "A", "", "2019-01-01 10:00:00", 0, 1),
        (4, None, None, None, 0, 0),
    ]
    assert sorted((r.Respondent, r.reason, r.rows) for r in aside.collect()) == [(1, "copy", 1), (1, "superseded", 1), (2, "superseded", 1), (3, "superseded", 1)]


def test_changes_between_versions(spark):
    schema = "respondent bigint, a string, b string, c string"
    old = [(1, "x", "y", "z"), (2, "x", None, "1"), (2, None, "x", "2"), (3, "x", "y", "z"), (4, "p", "q", "r"), (5, "s", "s", "s"), (5, "s", "s", "s")]
    new = [(1, "x", "y", "z"), (2, None, "x", "1"), (2, "x", None, "2"), (4, "p", None, "s"), (5, "s", "s", "s"), (6, None, None, None)]
    got = changed_respondents(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert sorted(map(tuple, got.collect())) == [
        (2, "changed", 2, 2, []),  # The same answers, combined in other rows.
        (3, "removed", 1, 0, None),
        (4, "changed", 1, 1, ["b", "c"]),
        (5, "changed", 2, 1, ["a", "b", "c"]),
        (6, "added", 0, 1, None),
    ]
    assert changed_respondents(got.sparkSession.createDataFrame(old, schema), spark.createDataFrame(old[::-1], schema)).count() == 0
