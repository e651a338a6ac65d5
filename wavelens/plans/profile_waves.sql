-- uses: load_responses_2017, load_responses_2018, load_responses_2019
WITH t2017 AS (SELECT CAST(respondent AS VARCHAR) AS respondent, CAST(professional AS VARCHAR) AS professional, CAST(codes_for_fun AS VARCHAR) AS codes_for_fun, CAST(country AS VARCHAR) AS country, CAST(enrolled AS VARCHAR) AS enrolled, CAST(employment_status AS VARCHAR) AS employment_status, CAST(formal_education AS VARCHAR) AS formal_education, CAST(company_size AS VARCHAR) AS company_size, CAST(developer_type AS VARCHAR) AS developer_type, CAST(years_coding AS VARCHAR) AS years_coding, CAST(years_coded_job AS VARCHAR) AS years_coded_job, CAST(job_contentment AS VARCHAR) AS job_contentment, CAST(i_d_e AS VARCHAR) AS i_d_e, CAST(have_worked_language AS VARCHAR) AS have_worked_language, CAST(want_work_language AS VARCHAR) AS want_work_language, CAST(have_worked_database AS VARCHAR) AS have_worked_database, CAST(want_work_database AS VARCHAR) AS want_work_database, CAST(salary AS VARCHAR) AS salary, CAST(hoped_salary AS VARCHAR) AS hoped_salary, CAST(remarks AS VARCHAR) AS remarks, CAST(submitted_at AS VARCHAR) AS submitted_at, row_number() OVER (ORDER BY respondent, CAST(respondent AS VARCHAR) NULLS FIRST, CAST(professional AS VARCHAR) NULLS FIRST, CAST(codes_for_fun AS VARCHAR) NULLS FIRST, CAST(country AS VARCHAR) NULLS FIRST, CAST(enrolled AS VARCHAR) NULLS FIRST, CAST(employment_status AS VARCHAR) NULLS FIRST, CAST(formal_education AS VARCHAR) NULLS FIRST, CAST(company_size AS VARCHAR) NULLS FIRST, CAST(developer_type AS VARCHAR) NULLS FIRST, CAST(years_coding AS VARCHAR) NULLS FIRST, CAST(years_coded_job AS VARCHAR) NULLS FIRST, CAST(job_contentment AS VARCHAR) NULLS FIRST, CAST(i_d_e AS VARCHAR) NULLS FIRST, CAST(have_worked_language AS VARCHAR) NULLS FIRST, CAST(want_work_language AS VARCHAR) NULLS FIRST, CAST(have_worked_database AS VARCHAR) NULLS FIRST, CAST(want_work_database AS VARCHAR) NULLS FIRST, CAST(salary AS VARCHAR) NULLS FIRST, CAST(hoped_salary AS VARCHAR) NULLS FIRST, CAST(remarks AS VARCHAR) NULLS FIRST, CAST(submitted_at AS VARCHAR) NULLS FIRST) AS rn FROM load_responses_2017),
c2017 AS (
  SELECT 2017 AS year, name, value, rn FROM t2017 UNPIVOT INCLUDE NULLS (value FOR name IN (respondent, professional, codes_for_fun, country, enrolled, employment_status, formal_education, company_size, developer_type, years_coding, years_coded_job, job_contentment, i_d_e, have_worked_language, want_work_language, have_worked_database, want_work_database, salary, hoped_salary, remarks, submitted_at))
),
p2017 AS (SELECT * FROM (VALUES ('respondent', 0), ('professional', 1), ('codes_for_fun', 2), ('country', 3), ('enrolled', 4), ('employment_status', 5), ('formal_education', 6), ('company_size', 7), ('developer_type', 8), ('years_coding', 9), ('years_coded_job', 10), ('job_contentment', 11), ('i_d_e', 12), ('have_worked_language', 13), ('want_work_language', 14), ('have_worked_database', 15), ('want_work_database', 16), ('salary', 17), ('hoped_salary', 18), ('remarks', 19), ('submitted_at', 20)) v(name, ordinal)),
t2018 AS (SELECT CAST(respondent AS VARCHAR) AS respondent, CAST(codes_for_fun AS VARCHAR) AS codes_for_fun, CAST(country AS VARCHAR) AS country, CAST(student AS VARCHAR) AS student, CAST(employment AS VARCHAR) AS employment, CAST(formal_education AS VARCHAR) AS formal_education, CAST(company_size AS VARCHAR) AS company_size, CAST(dev_type AS VARCHAR) AS dev_type, CAST(years_coding AS VARCHAR) AS years_coding, CAST(years_coding_prof AS VARCHAR) AS years_coding_prof, CAST(job_contentment AS VARCHAR) AS job_contentment, CAST(i_d_e AS VARCHAR) AS i_d_e, CAST(language_worked_with AS VARCHAR) AS language_worked_with, CAST(language_desire_next_year AS VARCHAR) AS language_desire_next_year, CAST(database_worked_with AS VARCHAR) AS database_worked_with, CAST(database_desire_next_year AS VARCHAR) AS database_desire_next_year, CAST(salary AS VARCHAR) AS salary, CAST(salary_type AS VARCHAR) AS salary_type, CAST(currency AS VARCHAR) AS currency, CAST(converted_salary AS VARCHAR) AS converted_salary, CAST(remarks AS VARCHAR) AS remarks, CAST(submitted_at AS VARCHAR) AS submitted_at, row_number() OVER (ORDER BY respondent, CAST(respondent AS VARCHAR) NULLS FIRST, CAST(codes_for_fun AS VARCHAR) NULLS FIRST, CAST(country AS VARCHAR) NULLS FIRST, CAST(student AS VARCHAR) NULLS FIRST, CAST(employment AS VARCHAR) NULLS FIRST, CAST(formal_education AS VARCHAR) NULLS FIRST, CAST(company_size AS VARCHAR) NULLS FIRST, CAST(dev_type AS VARCHAR) NULLS FIRST, CAST(years_coding AS VARCHAR) NULLS FIRST, CAST(years_coding_prof AS VARCHAR) NULLS FIRST, CAST(job_contentment AS VARCHAR) NULLS FIRST, CAST(i_d_e AS VARCHAR) NULLS FIRST, CAST(language_worked_with AS VARCHAR) NULLS FIRST, CAST(language_desire_next_year AS VARCHAR) NULLS FIRST, CAST(database_worked_with AS VARCHAR) NULLS FIRST, CAST(database_desire_next_year AS VARCHAR) NULLS FIRST, CAST(salary AS VARCHAR) NULLS FIRST, CAST(salary_type AS VARCHAR) NULLS FIRST, CAST(currency AS VARCHAR) NULLS FIRST, CAST(converted_salary AS VARCHAR) NULLS FIRST, CAST(remarks AS VARCHAR) NULLS FIRST, CAST(submitted_at AS VARCHAR) NULLS FIRST) AS rn FROM load_responses_2018),
c2018 AS (
  SELECT 2018 AS year, name, value, rn FROM t2018 UNPIVOT INCLUDE NULLS (value FOR name IN (respondent, codes_for_fun, country, student, employment, formal_education, company_size, dev_type, years_coding, years_coding_prof, job_contentment, i_d_e, language_worked_with, language_desire_next_year, database_worked_with, database_desire_next_year, salary, salary_type, currency, converted_salary, remarks, submitted_at))
),
p2018 AS (SELECT * FROM (VALUES ('respondent', 0), ('codes_for_fun', 1), ('country', 2), ('student', 3), ('employment', 4), ('formal_education', 5), ('company_size', 6), ('dev_type', 7), ('years_coding', 8), ('years_coding_prof', 9), ('job_contentment', 10), ('i_d_e', 11), ('language_worked_with', 12), ('language_desire_next_year', 13), ('database_worked_with', 14), ('database_desire_next_year', 15), ('salary', 16), ('salary_type', 17), ('currency', 18), ('converted_salary', 19), ('remarks', 20), ('submitted_at', 21)) v(name, ordinal)),
t2019 AS (SELECT CAST(respondent AS VARCHAR) AS respondent, CAST(main_role AS VARCHAR) AS main_role, CAST(codes_for_fun AS VARCHAR) AS codes_for_fun, CAST(country AS VARCHAR) AS country, CAST(student AS VARCHAR) AS student, CAST(employment AS VARCHAR) AS employment, CAST(ed_level AS VARCHAR) AS ed_level, CAST(org_size AS VARCHAR) AS org_size, CAST(dev_type AS VARCHAR) AS dev_type, CAST(years_coding AS VARCHAR) AS years_coding, CAST(years_code_pro AS VARCHAR) AS years_code_pro, CAST(job_contentment AS VARCHAR) AS job_contentment, CAST(dev_environ AS VARCHAR) AS dev_environ, CAST(language_worked_with AS VARCHAR) AS language_worked_with, CAST(language_desire_next_year AS VARCHAR) AS language_desire_next_year, CAST(database_worked_with AS VARCHAR) AS database_worked_with, CAST(database_desire_next_year AS VARCHAR) AS database_desire_next_year, CAST(pay_amount AS VARCHAR) AS pay_amount, CAST(pay_period AS VARCHAR) AS pay_period, CAST(pay_currency AS VARCHAR) AS pay_currency, CAST(converted_comp AS VARCHAR) AS converted_comp, CAST(remarks AS VARCHAR) AS remarks, CAST(submitted_at AS VARCHAR) AS submitted_at, row_number() OVER (ORDER BY respondent, CAST(respondent AS VARCHAR) NULLS FIRST, CAST(main_role AS VARCHAR) NULLS FIRST, CAST(codes_for_fun AS VARCHAR) NULLS FIRST, CAST(country AS VARCHAR) NULLS FIRST, CAST(student AS VARCHAR) NULLS FIRST, CAST(employment AS VARCHAR) NULLS FIRST, CAST(ed_level AS VARCHAR) NULLS FIRST, CAST(org_size AS VARCHAR) NULLS FIRST, CAST(dev_type AS VARCHAR) NULLS FIRST, CAST(years_coding AS VARCHAR) NULLS FIRST, CAST(years_code_pro AS VARCHAR) NULLS FIRST, CAST(job_contentment AS VARCHAR) NULLS FIRST, CAST(dev_environ AS VARCHAR) NULLS FIRST, CAST(language_worked_with AS VARCHAR) NULLS FIRST, CAST(language_desire_next_year AS VARCHAR) NULLS FIRST, CAST(database_worked_with AS VARCHAR) NULLS FIRST, CAST(database_desire_next_year AS VARCHAR) NULLS FIRST, CAST(pay_amount AS VARCHAR) NULLS FIRST, CAST(pay_period AS VARCHAR) NULLS FIRST, CAST(pay_currency AS VARCHAR) NULLS FIRST, CAST(converted_comp AS VARCHAR) NULLS FIRST, CAST(remarks AS VARCHAR) NULLS FIRST, CAST(submitted_at AS VARCHAR) NULLS FIRST) AS rn FROM load_responses_2019),
c2019 AS (
  SELECT 2019 AS year, name, value, rn FROM t2019 UNPIVOT INCLUDE NULLS (value FOR name IN (respondent, main_role, codes_for_fun, country, student, employment, ed_level, org_size, dev_type, years_coding, years_code_pro, job_contentment, dev_environ, language_worked_with, language_desire_next_year, database_worked_with, database_desire_next_year, pay_amount, pay_period, pay_currency, converted_comp, remarks, submitted_at))
),
p2019 AS (SELECT * FROM (VALUES ('respondent', 0), ('main_role', 1), ('codes_for_fun', 2), ('country', 3), ('student', 4), ('employment', 5), ('ed_level', 6), ('org_size', 7), ('dev_type', 8), ('years_coding', 9), ('years_code_pro', 10), ('job_contentment', 11), ('dev_environ', 12), ('language_worked_with', 13), ('language_desire_next_year', 14), ('database_worked_with', 15), ('database_desire_next_year', 16), ('pay_amount', 17), ('pay_period', 18), ('pay_currency', 19), ('converted_comp', 20), ('remarks', 21), ('submitted_at', 22)) v(name, ordinal)),
cells AS (
  SELECT c.year, p.ordinal, c.value, c.rn FROM c2017 c JOIN p2017 p ON p.name = c.name
  UNION ALL SELECT c.year, p.ordinal, c.value, c.rn FROM c2018 c JOIN p2018 p ON p.name = c.name
  UNION ALL SELECT c.year, p.ordinal, c.value, c.rn FROM c2019 c JOIN p2019 p ON p.name = c.name
),
stats AS (
  SELECT year, ordinal,
    1.0 - CAST(count(value) AS DOUBLE) / count(*) AS nulls,
    count(DISTINCT value) AS uniques,
    max(value) FILTER (WHERE rn = 1) AS response_1,
    max(value) FILTER (WHERE rn = 2) AS response_2,
    max(value) FILTER (WHERE rn = 3) AS response_3
  FROM cells
  GROUP BY year, ordinal
),
dict AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(ordinal AS INTEGER) AS ordinal,
    lower(left("column", 1) || regexp_replace(substr("column", 2), '([A-Z])', '_\1', 'g')) AS column_name,
    question_text
  FROM wave_questions WHERE year BETWEEN 2017 AND 2019
)
SELECT d.year, d.column_name, d.question_text, s.nulls, s.uniques, s.response_1, s.response_2, s.response_3
FROM dict d LEFT JOIN stats s ON s.year = d.year AND s.ordinal = d.ordinal
