WITH w AS (
  SELECT 2017 AS year, Respondent, Salary AS usd, DeveloperType AS titles FROM wave_2017_responses
  UNION ALL SELECT 2018, Respondent, ConvertedSalary, DevType FROM wave_2018_responses
  UNION ALL SELECT 2019, Respondent, ConvertedComp, DevType FROM wave_2019_responses
),
ids AS (SELECT year, Respondent, count(*) AS n FROM w GROUP BY year, Respondent),
copies AS (
  SELECT 2017 AS year, count(*) - count(DISTINCT t) AS exact_copies FROM wave_2017_responses t
  UNION ALL SELECT 2018, count(*) - count(DISTINCT t) FROM wave_2018_responses t
  UNION ALL SELECT 2019, count(*) - count(DISTINCT t) FROM wave_2019_responses t
),
base AS (
  SELECT year,
    count(*) AS rows,
    count(*) FILTER (WHERE usd IS NOT NULL
      AND usd NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
      AND NOT regexp_full_match(usd, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS unparsed_salary,
    count(*) FILTER (WHERE titles IS NULL
      OR titles IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS missing_titles
  FROM w GROUP BY year
),
idc AS (SELECT year, count(*) AS distinct_respondents, count(*) FILTER (WHERE n > 1) AS repeated_ids FROM ids GROUP BY year)
SELECT CAST(base.year AS INTEGER) AS year, rows, distinct_respondents, repeated_ids, exact_copies, unparsed_salary, missing_titles
FROM base JOIN idc ON idc.year = base.year JOIN copies ON copies.year = base.year
