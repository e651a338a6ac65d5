"""Small raw waves built by the tests: ten made-up responses chosen to hit every recoding rule."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

COLUMNS_2017 = [
    "Respondent", "Professional", "Country", "EmploymentStatus", "FormalEducation", "CompanySize",
    "DeveloperType", "YearsCodedJob", "IDE", "HaveWorkedLanguage", "WantWorkLanguage",
    "HaveWorkedDatabase", "WantWorkDatabase", "Salary",
]
COLUMNS_2018 = [
    "Respondent", "Country", "Student", "Employment", "FormalEducation", "CompanySize", "DevType",
    "YearsCodingProf", "IDE", "LanguageWorkedWith", "LanguageDesireNextYear", "DatabaseWorkedWith",
    "DatabaseDesireNextYear", "ConvertedSalary",
]
COLUMNS_2019 = [
    "Respondent", "Country", "Student", "Employment", "EdLevel", "OrgSize", "DevType", "YearsCodePro",
    "DevEnviron", "LanguageWorkedWith", "LanguageDesireNextYear", "DatabaseWorkedWith",
    "DatabaseDesireNextYear", "ConvertedComp",
]


def _row(cols, **values):
    return tuple(values.get(c) for c in cols)


def golden_rows():
    w17 = [
        _row(COLUMNS_2017, Respondent=1, Country="United States", DeveloperType="Data scientist; Web developer",
             YearsCodedJob="2 to 3 years", Salary="100000", FormalEducation="Master's degree",
             EmploymentStatus="Full-time", Professional="Professional developer"),
        _row(COLUMNS_2017, Respondent=2, Country="United States", DeveloperType="Machine learning specialist",
             YearsCodedJob="5 to 6 years", Salary="120000", FormalEducation="Doctoral degree",
             EmploymentStatus="Full-time", Professional="Professional developer"),
        _row(COLUMNS_2017, Respondent=3, Country="United States", DeveloperType="", YearsCodedJob="",
             Salary="", FormalEducation="I prefer not to answer", EmploymentStatus="", Professional="Student"),
        _row(COLUMNS_2017, Respondent=4, Country="United States", DeveloperType="Web developer",
             YearsCodedJob="10 to 11 years", Salary="80000", FormalEducation="Associate degree",
             EmploymentStatus="Part-time", Professional=""),
    ]
    w18 = [
        _row(COLUMNS_2018, Respondent=1, Country="United States", DevType="Data or business analyst",
             YearsCodingProf="9-11 years", ConvertedSalary="70000", FormalEducation="Associate degree",
             Employment="Full-time", Student="Yes, part-time"),
        _row(COLUMNS_2018, Respondent=2, Country="Germany", DevType="Engineer, data", YearsCodingProf="0-2 years",
             ConvertedSalary="60000", FormalEducation="Other doctoral degree", Employment="Full-time", Student="No"),
        _row(COLUMNS_2018, Respondent=3, Country="United States", DevType="Back-end developer",
             YearsCodingProf="12-14 years", ConvertedSalary="90000", FormalEducation="Bachelor's degree",
             Employment="Full-time", Student="Yes, full-time"),
    ]
    w19 = [
        _row(COLUMNS_2019, Respondent=1, Country="United States", DevType="Engineer, data;Data or business analyst",
             YearsCodePro="8", ConvertedComp="130000", EdLevel="Professional degree", Employment="Full-time",
             Student="No"),
        _row(COLUMNS_2019, Respondent=2, Country="United States", DevType="Engineer, data;Mobile developer",
             YearsCodePro="Less than 1 year", ConvertedComp="NA", EdLevel="Some college, no bachelor's degree",
             Employment="Part-time", Student="Yes, full-time"),
        _row(COLUMNS_2019, Respondent=3, Country="India", DevType="Back-end developer", YearsCodePro="10",
             ConvertedComp="20000", EdLevel="Secondary school", Employment="Full-time", Student="NA"),
    ]
    return w17, w18, w19


def _schema(cols):
    return ", ".join(f"`{c}` {'bigint' if c == 'Respondent' else 'string'}" for c in cols)


def write_golden(spark: SparkSession) -> str:
    """Writes the golden waves as raw Parquet tables in a new folder and returns it."""
    folder = tempfile.mkdtemp(prefix="run-golden-", dir="/tmp")
    w17, w18, w19 = golden_rows()
    for year, rows, cols in ((2017, w17, COLUMNS_2017), (2018, w18, COLUMNS_2018), (2019, w19, COLUMNS_2019)):
        spark.createDataFrame(rows, _schema(cols)).coalesce(1).write.parquet(os.path.join(folder, f"wave_{year}_responses.parquet"))
    return folder
