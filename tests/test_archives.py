"""Archive loading: allow-listed members only, ISO-8859-2 decoding, quoted CSV fields, last member wins."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from wavelens.session import table_path
from wavelens.sources.archives import archive_members, load_archives, read_archive_files, read_survey_archives, select_members, stored_archives
from wavelens.sources.tables import read_stored


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)


def test_load_archive(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export rows: a Latin-2 byte (0xA3 is a capital L with stroke), and a quoted field
    # holding a comma, a line break and a doubled quote.
    responses = (
        b'Respondent,Country,Remarks,Salary\r\n'
        b'1,\xa3odz,"a, b\nc ""d""",85000\r\n'
        b'2,NA,,62.5\r\n'
    )
    schema = b'Column,QuestionText\r\nRespondent,"Id, random"\r\nCountry,Where\r\nRemarks,Other\r\nSalary,Pay\r\n'
    _zip(
        os.path.join(folder, "survey_a_b-c_2017.zip"),
        [
            ("README.txt", b"not data"),
            ("survey_results_public.csv", b"Respondent\r\n99\r\n"),
            ("survey_results_schema.csv", schema),
            ("x/survey_results_public.csv", b"Respondent\r\n98\r\n"),
            ("2017 Developer Survey Results.csv", responses),
        ],
    )
    _zip(os.path.join(folder, "notes.zip.part"), [("survey_results_public.csv", b"x")])
    files = read_archive_files(spark, folder)
    listed = {tuple(r) for r in stored_archives(files.select("path")).select("survey_id", "year").collect()}
    assert listed == {("a_b-c", 2017)}
    chosen = {
        (r.member_name, r.kind, r.chosen)
        for r in select_members(stored_archives(files.select("path")), archive_members(files)).collect()
    }
    assert chosen == {
        ("survey_results_public.csv", "responses", False),
        ("survey_results_schema.csv", "questions", True),
        ("2017 Developer Survey Results.csv", "responses", True),
    }
    result = {r.table_name: (r.rows, r.columns) for r in load_archives(spark, files, folder).collect()}
    assert result == {"survey_2017_responses": (2, 4), "survey_2017_questions": (4, 4)}
    rows = read_stored(spark, table_path(spark, folder, "archives/survey_2017_responses")).orderBy("respondent").collect()
    assert [tuple(r) for r in rows] == [(1, "Łodz", 'a, b\nc "d"', 85000.0), (2, None, None, 62.5)]
    q = read_stored(spark, table_path(spark, folder, "archives/survey_2017_questions")).orderBy("ordinal").collect()
    assert [(r.ordinal, r.column_name, r.question_text) for r in q][:2] == [(0, "respondent", "Id, random"), (1, "country", "Where")]


def test_each_kind_comes_from_the_latest_archive_that_has_it(spark):
    # Made-up exports of a year without a specification: the newer archive has no dictionary.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    long_remark = "x" * 200_000
    older = [("survey_results_schema.csv", "Column,QuestionText\nRespondent,Id\n"), ("survey_results_public.csv", "Respondent,Pay\n1,2\n")]
    newer = [("survey_results_public.csv", f"Respondent,Pay,Remark,\n1,2.5,NA,\n\n2,,{long_remark},x\n3\n")]
    for name, members, modified in (("survey_z_2021.zip", older, 1_000_000), ("survey_a_2021.zip", newer, 2_000_000)):
        _zip(os.path.join(folder, name), members)
        os.utime(os.path.join(folder, name), (modified, modified))
    result = {r.table_name: (r.path.rsplit("/", 1)[-1], r.rows, r.columns) for r in load_archives(spark, read_archive_files(spark, folder), folder).collect()}
    assert result == {"survey_2021_responses": ("survey_a_2021.zip", 3, 4), "survey_2021_questions": ("survey_z_2021.zip", 1, 4)}
    rows = read_stored(spark, table_path(spark, folder, "archives/survey_2021_responses"))
    assert rows.dtypes == [("respondent", "bigint"), ("pay", "double"), ("remark", "string"), ("col_3_unnamed", "string")]
    assert sorted(map(tuple, rows.collect())) == [(1, 2.5, None, None), (2, None, long_remark, "x"), (3, None, None, None)]


def test_reading_archives_in_place(spark):
    # Made-up exports; the archive of 2018 is damaged, so opening it would fail.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    members = [("survey_results_schema.csv", 'Column,QuestionText\nId,"Which ""id""?"\n'), ("survey_results_public.csv", "Id,Remark\n1,NA\n1,NA\n2, \xa3\n".encode("latin-1"))]
    for name in ("survey_a_2019.zip", "survey_b_2019.zip", "survey_c_2018.zip"):
        _zip(os.path.join(folder, name), members)
    files = read_archive_files(spark, folder)
    listed = archive_members(files).persist()
    assert listed.count() == 6
    with open(os.path.join(folder, "survey_c_2018.zip"), "wb") as damaged:
        damaged.write(b"no archive")
    found = read_survey_archives(read_archive_files(spark, folder), listed, "year = 2019 AND kind = 'responses'").collect()
    assert sorted((r.path[-17:], *map(tuple, (r.header, r.fields))) for r in found) == [
        (name, ("Id", "Remark"), fields) for name in ("survey_a_2019.zip", "survey_b_2019.zip") for fields in (("1", "NA"), ("1", "NA"), ("2", " Ł"))
    ]
    questions = read_survey_archives(read_archive_files(spark, folder), listed, "year = 2019 AND kind = 'questions'")
    assert [r.fields for r in questions.collect()] == [["Id", 'Which "id"?']] * 2
    assert read_survey_archives(files, listed, "year = 1999").count() == 0


def test_archives_in_pieces_read_as_whole_ones(spark):
    # Made-up exports. Pieces arrive out of order and in several partitions.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, remark in (("survey_a_2019.zip", "first"), ("survey_b_2019.zip", "second")):
        _zip(os.path.join(folder, name), [("survey_results_schema.csv", "Column,QuestionText\nId,Which\n"), ("survey_results_public.csv", f"Id,Remark\n1,{remark}\n")])
    whole = read_archive_files(spark, folder)
    numbered = whole.select("*", F.explode(F.expr("sequence(0, CAST((length - 1) DIV 50 AS INT))")).alias("piece"))
    pieces = numbered.select("path", "modificationTime", "piece", F.expr("substring(content, piece * 50 + 1, 50)").alias("content")).repartition(5, F.rand(1))
    members = archive_members(pieces)
    assert sorted(members.collect()) == sorted(archive_members(whole).collect())
    assert sorted(read_survey_archives(pieces, members).collect()) == sorted(read_survey_archives(whole, members).collect())
    assert load_archives(spark, pieces, folder).select("table_name", "path", "rows").collect() == load_archives(spark, whole, folder).select("table_name", "path", "rows").collect()
