-- Fact rows of the three raw waves, written directly in DuckDB SQL as an independent
-- statement of the harmonization rules. Missing-answer tokens become NULL first.
WITH
w17 AS (
  SELECT
    Respondent,
    CASE WHEN Country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Country END AS country,
    CASE WHEN CompanySize IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CompanySize END AS company_size,
    CASE WHEN DeveloperType IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DeveloperType END AS titles_text,
    CASE WHEN YearsCodedJob IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE YearsCodedJob END AS experience,
    CASE WHEN regexp_full_match(Salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Salary AS DOUBLE) END AS salary,
    CASE WHEN FormalEducation IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE FormalEducation END AS education,
    CASE WHEN EmploymentStatus IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE EmploymentStatus END AS employment,
    CASE WHEN IDE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE IDE END AS editors,
    CASE WHEN HaveWorkedLanguage IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE HaveWorkedLanguage END AS lang_used,
    CASE WHEN WantWorkLanguage IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE WantWorkLanguage END AS lang_wanted,
    CASE WHEN HaveWorkedDatabase IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE HaveWorkedDatabase END AS db_used,
    CASE WHEN WantWorkDatabase IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE WantWorkDatabase END AS db_wanted,
    CASE WHEN Professional IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Professional END AS student_text
  FROM wave_2017_responses
),
w18 AS (
  SELECT
    Respondent,
    CASE WHEN Country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Country END AS country,
    CASE WHEN CompanySize IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CompanySize END AS company_size,
    CASE WHEN DevType IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DevType END AS titles_text,
    CASE WHEN YearsCodingProf IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE YearsCodingProf END AS experience,
    CASE WHEN regexp_full_match(ConvertedSalary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(ConvertedSalary AS DOUBLE) END AS salary,
    CASE WHEN FormalEducation IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE FormalEducation END AS education,
    CASE WHEN Employment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Employment END AS employment,
    CASE WHEN IDE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE IDE END AS editors,
    CASE WHEN LanguageWorkedWith IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LanguageWorkedWith END AS lang_used,
    CASE WHEN LanguageDesireNextYear IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LanguageDesireNextYear END AS lang_wanted,
    CASE WHEN DatabaseWorkedWith IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DatabaseWorkedWith END AS db_used,
    CASE WHEN DatabaseDesireNextYear IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DatabaseDesireNextYear END AS db_wanted,
    CASE WHEN Student IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Student END AS student_text
  FROM wave_2018_responses
),
w19 AS (
  SELECT
    Respondent,
    CASE WHEN Country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Country END AS country,
    CASE WHEN OrgSize IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE OrgSize END AS company_size,
    CASE WHEN DevType IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DevType END AS titles_text,
    CASE WHEN YearsCodePro IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE YearsCodePro END AS experience,
    CASE WHEN regexp_full_match(ConvertedComp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(ConvertedComp AS DOUBLE) END AS salary,
    CASE WHEN EdLevel IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE EdLevel END AS education,
    CASE WHEN Employment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Employment END AS employment,
    CASE WHEN DevEnviron IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DevEnviron END AS editors,
    CASE WHEN LanguageWorkedWith IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LanguageWorkedWith END AS lang_used,
    CASE WHEN LanguageDesireNextYear IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LanguageDesireNextYear END AS lang_wanted,
    CASE WHEN DatabaseWorkedWith IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DatabaseWorkedWith END AS db_used,
    CASE WHEN DatabaseDesireNextYear IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DatabaseDesireNextYear END AS db_wanted,
    CASE WHEN Student IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE Student END AS student_text
  FROM wave_2019_responses
),
shaped AS (
  SELECT
    2017 AS year, Respondent, country, company_size,
    coalesce(string_split(replace(titles_text, ' ', ''), ';'), ['Unset']) AS titles,
    CASE
      WHEN experience IS NULL THEN NULL
      WHEN experience IN ('Less than a year', '1 to 2 years') THEN '0-2 years'
      WHEN experience IN ('2 to 3 years', '3 to 4 years', '4 to 5 years') THEN '3-5 years'
      WHEN experience IN ('5 to 6 years', '6 to 7 years', '7 to 8 years', '8 to 9 years', '9 to 10 years') THEN '6-10 years'
      ELSE '10+ years'
    END AS years_professional_experience,
    salary,
    CASE
      WHEN education IS NULL OR education = 'I prefer not to answer' THEN NULL
      WHEN contains(education, 'never completed') THEN 'None'
      WHEN contains(education, 'Primary') THEN 'Primary'
      WHEN contains(education, 'Secondary') THEN 'High School'
      WHEN contains(education, 'Bachelor') THEN 'College'
      WHEN contains(education, 'Some college') THEN 'Some college'
      WHEN contains(education, 'Master') THEN 'Masters'
      WHEN contains(education, 'Doctoral') OR contains(education, 'Professional') THEN 'Advanced'
      ELSE education
    END AS education_level,
    employment, editors, lang_used, lang_wanted, db_used, db_wanted,
    coalesce(contains(student_text, 'Student'), false) AS student,
    ['Datascientist', 'Machinelearningspecialist'] AS analytics_set
  FROM w17
  UNION ALL
  SELECT
    2018, Respondent, country, company_size,
    coalesce(string_split(titles_text, ';'), ['Unset']),
    CASE
      WHEN experience IS NULL THEN NULL
      WHEN experience = '0-2 years' THEN '0-2 years'
      WHEN experience = '3-5 years' THEN '3-5 years'
      WHEN experience IN ('6-8 years', '9-11 years') THEN '6-10 years'
      ELSE '10+ years'
    END,
    salary,
    CASE
      WHEN education IS NULL OR contains(education, 'prefer not to answer') THEN NULL
      WHEN contains(education, 'never completed') THEN 'None'
      WHEN contains(education, 'Primary') THEN 'Primary'
      WHEN contains(education, 'Secondary') THEN 'High School'
      WHEN contains(education, 'Bachelor') THEN 'College'
      WHEN contains(education, 'Some college') OR contains(education, 'Associate') THEN 'Some college'
      WHEN contains(education, 'Master') THEN 'Masters'
      WHEN contains(education, 'Doctoral') OR contains(education, 'Professional') OR contains(education, 'doctoral') THEN 'Advanced'
      ELSE education
    END,
    employment, editors, lang_used, lang_wanted, db_used, db_wanted,
    coalesce(contains(student_text, 'Yes'), false),
    ['Data or business analyst', 'Data scientist or machine learning specialist']
  FROM w18
  UNION ALL
  SELECT
    2019, Respondent, country, company_size,
    coalesce(string_split(titles_text, ';'), ['Unset']),
    CASE
      WHEN experience IS NULL THEN NULL
      WHEN experience IN ('Less than 1 year', '1', '2') THEN '0-2 years'
      WHEN experience IN ('3', '4', '5') THEN '3-5 years'
      WHEN experience IN ('6', '7', ' 8', '9', '10') THEN '6-10 years'
      ELSE '10+ years'
    END,
    salary,
    CASE
      WHEN education IS NULL OR contains(education, 'prefer not to answer') THEN NULL
      WHEN contains(education, 'never completed') THEN 'None'
      WHEN contains(education, 'Primary') THEN 'Primary'
      WHEN contains(education, 'Secondary') THEN 'High School'
      WHEN contains(education, 'Bachelor') THEN 'College'
      WHEN contains(education, 'Some college') OR contains(education, 'Associate') THEN 'Some college'
      WHEN contains(education, 'Master') THEN 'Masters'
      WHEN contains(education, 'Doctoral') OR contains(education, 'Professional') OR contains(education, 'doctoral') THEN 'Advanced'
      ELSE education
    END,
    employment, editors, lang_used, lang_wanted, db_used, db_wanted,
    coalesce(contains(student_text, 'Yes'), false),
    ['Data or business analyst', 'Data scientist or machine learning specialist', 'Engineer, data']
  FROM w19
)
SELECT
  CAST(year AS INTEGER) AS year,
  CAST(Respondent AS BIGINT) AS respondent,
  country,
  company_size,
  titles,
  years_professional_experience,
  salary AS annual_salary_usd,
  education_level,
  employment AS employment_status,
  coalesce(string_split(editors, ';'), ['Unset']) AS development_environments,
  coalesce(string_split(lang_used, ';'), ['Unset']) AS development_languages_used,
  coalesce(string_split(lang_wanted, ';'), ['Unset']) AS development_languages_wanted,
  coalesce(string_split(db_used, ';'), ['Unset']) AS databases_used,
  coalesce(string_split(db_wanted, ';'), ['Unset']) AS databases_wanted,
  student,
  len(list_filter(titles, lambda t: list_contains(analytics_set, t))) > 0 AS has_analytics_title,
  len(list_filter(titles, lambda t: NOT list_contains(analytics_set, t))) = 0 AS has_analytics_title_only
FROM shaped
