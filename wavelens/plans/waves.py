"""Per-wave configuration: where each fact column comes from and how it is recoded.

A new wave is a new :class:`WaveSpec`, not new code. The three presets below are
the 2017, 2018 and 2019 exports of the developer survey.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Fact columns built by splitting ';'-joined multi-select answers, in fact-table order.
ARRAY_COLUMNS = (
    "development_environments",
    "development_languages_used",
    "development_languages_wanted",
    "databases_used",
    "databases_wanted",
)

# The fact table's columns and Spark types, in order.
FACT_SCHEMA = (
    ("year", "int"),
    ("respondent", "bigint"),
    ("country", "string"),
    ("company_size", "string"),
    ("titles", "array<string>"),
    ("years_professional_experience", "string"),
    ("annual_salary_usd", "double"),
    ("education_level", "string"),
    ("employment_status", "string"),
    ("development_environments", "array<string>"),
    ("development_languages_used", "array<string>"),
    ("development_languages_wanted", "array<string>"),
    ("databases_used", "array<string>"),
    ("databases_wanted", "array<string>"),
    ("student", "boolean"),
    ("has_analytics_title", "boolean"),
    ("has_analytics_title_only", "boolean"),
)

FACT_COLUMNS = tuple(name for name, _ in FACT_SCHEMA)

TEN_PLUS = "10+ years"


@dataclass(frozen=True)
class WaveSpec:
    """How one wave's loaded table maps onto the fact table.

    ``sources`` maps each fact column to the wave's stored (snake-case) column.
    """

    year: int
    raw_table: str
    double_columns: tuple[str, ...]
    sources: Mapping[str, str]
    strip_title_spaces: bool
    experience_bands: Mapping[str, tuple[str, ...]]
    education_rules: tuple[tuple[tuple[str, ...], str], ...]
    education_null_equals: tuple[str, ...] = ()
    education_null_contains: tuple[str, ...] = ()
    student_column: str = "student"
    student_marker: str = "Yes"
    analytics_titles: tuple[str, ...] = ()
    experience_default: str = TEN_PLUS

    @property
    def stored_table(self) -> str:
        return f"survey_{self.year}_responses"

    @property
    def questions_table(self) -> str:
        return f"survey_{self.year}_questions"


# Education levels: substrings tested in order, the first match decides (case-sensitive).
EDUCATION_RULES_2017 = (
    (("never completed",), "None"),
    (("Primary",), "Primary"),
    (("Secondary",), "High School"),
    (("Bachelor",), "College"),
    (("Some college",), "Some college"),
    (("Master",), "Masters"),
    (("Doctoral", "Professional"), "Advanced"),
)

EDUCATION_RULES_LATER = (
    (("never completed",), "None"),
    (("Primary",), "Primary"),
    (("Secondary",), "High School"),
    (("Bachelor",), "College"),
    (("Some college", "Associate"), "Some college"),
    (("Master",), "Masters"),
    (("Doctoral", "Professional", "doctoral"), "Advanced"),
)

# Experience answers per band, matched as whole text; anything else is '10+ years'.
EXPERIENCE_2017 = {
    "0-2 years": ("Less than a year", "1 to 2 years"),
    "3-5 years": ("2 to 3 years", "3 to 4 years", "4 to 5 years"),
    "6-10 years": ("5 to 6 years", "6 to 7 years", "7 to 8 years", "8 to 9 years", "9 to 10 years"),
}

EXPERIENCE_2018 = {
    "0-2 years": ("0-2 years",),
    "3-5 years": ("3-5 years",),
    "6-10 years": ("6-8 years", "9-11 years"),
}

# ' 8' with a leading space is intentional: the plain answer '8' lands in '10+ years'.
EXPERIENCE_2019 = {
    "0-2 years": ("Less than 1 year", "1", "2"),
    "3-5 years": ("3", "4", "5"),
    "6-10 years": ("6", "7", " 8", "9", "10"),
}

# Job titles that make a respondent an analytics respondent, per wave.
ANALYTICS_TITLES_2017 = ("Datascientist", "Machinelearningspecialist")
ANALYTICS_TITLES_2018 = ("Data or business analyst", "Data scientist or machine learning specialist")
ANALYTICS_TITLES_2019 = ANALYTICS_TITLES_2018 + ("Engineer, data",)

WAVE_2017 = WaveSpec(
    year=2017,
    raw_table="wave_2017_responses",
    double_columns=("job_contentment", "salary", "hoped_salary"),
    sources={
        "country": "country",
        "company_size": "company_size",
        "titles": "developer_type",
        "years_professional_experience": "years_coded_job",
        "annual_salary_usd": "salary",
        "education_level": "formal_education",
        "employment_status": "employment_status",
        "development_environments": "i_d_e",
        "development_languages_used": "have_worked_language",
        "development_languages_wanted": "want_work_language",
        "databases_used": "have_worked_database",
        "databases_wanted": "want_work_database",
    },
    strip_title_spaces=True,
    experience_bands=EXPERIENCE_2017,
    education_rules=EDUCATION_RULES_2017,
    education_null_equals=("I prefer not to answer",),
    student_column="professional",
    student_marker="Student",
    analytics_titles=ANALYTICS_TITLES_2017,
)

WAVE_2018 = WaveSpec(
    year=2018,
    raw_table="wave_2018_responses",
    double_columns=("job_contentment", "converted_salary"),
    sources={
        "country": "country",
        "company_size": "company_size",
        "titles": "dev_type",
        "years_professional_experience": "years_coding_prof",
        "annual_salary_usd": "converted_salary",
        "education_level": "formal_education",
        "employment_status": "employment",
        "development_environments": "i_d_e",
        "development_languages_used": "language_worked_with",
        "development_languages_wanted": "language_desire_next_year",
        "databases_used": "database_worked_with",
        "databases_wanted": "database_desire_next_year",
    },
    strip_title_spaces=False,
    experience_bands=EXPERIENCE_2018,
    education_rules=EDUCATION_RULES_LATER,
    education_null_contains=("prefer not to answer",),
    analytics_titles=ANALYTICS_TITLES_2018,
)

WAVE_2019 = WaveSpec(
    year=2019,
    raw_table="wave_2019_responses",
    double_columns=("job_contentment", "converted_comp"),
    sources={
        "country": "country",
        "company_size": "org_size",
        "titles": "dev_type",
        "years_professional_experience": "years_code_pro",
        "annual_salary_usd": "converted_comp",
        "education_level": "ed_level",
        "employment_status": "employment",
        "development_environments": "dev_environ",
        "development_languages_used": "language_worked_with",
        "development_languages_wanted": "language_desire_next_year",
        "databases_used": "database_worked_with",
        "databases_wanted": "database_desire_next_year",
    },
    strip_title_spaces=False,
    experience_bands=EXPERIENCE_2019,
    education_rules=EDUCATION_RULES_LATER,
    education_null_contains=("prefer not to answer",),
    analytics_titles=ANALYTICS_TITLES_2019,
)

DEFAULT_WAVES: tuple[WaveSpec, ...] = (WAVE_2017, WAVE_2018, WAVE_2019)


def wave_by_year(year: int, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> WaveSpec:
    for w in waves:
        if w.year == year:
            return w
    raise KeyError(f"no wave specification for year {year}")


def analytics_sets(waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> dict[int, tuple[str, ...]]:
    return {w.year: w.analytics_titles for w in waves}
