WITH answers AS (
  SELECT 2017 AS year,
    CASE WHEN YearsCodedJob IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE YearsCodedJob END AS raw_answer
  FROM wave_2017_responses
  UNION ALL
  SELECT 2018,
    CASE WHEN YearsCodingProf IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE YearsCodingProf END
  FROM wave_2018_responses
  UNION ALL
  SELECT 2019,
    CASE WHEN YearsCodePro IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE YearsCodePro END
  FROM wave_2019_responses
)
SELECT CAST(year AS INTEGER) AS year, raw_answer,
  CASE
    WHEN raw_answer IS NULL THEN NULL
    WHEN year = 2017 AND raw_answer IN ('Less than a year', '1 to 2 years') THEN '0-2 years'
    WHEN year = 2017 AND raw_answer IN ('2 to 3 years', '3 to 4 years', '4 to 5 years') THEN '3-5 years'
    WHEN year = 2017 AND raw_answer IN ('5 to 6 years', '6 to 7 years', '7 to 8 years', '8 to 9 years', '9 to 10 years') THEN '6-10 years'
    WHEN year = 2018 AND raw_answer IN ('0-2 years', '3-5 years') THEN raw_answer
    WHEN year = 2018 AND raw_answer IN ('6-8 years', '9-11 years') THEN '6-10 years'
    WHEN year = 2019 AND raw_answer IN ('Less than 1 year', '1', '2') THEN '0-2 years'
    WHEN year = 2019 AND raw_answer IN ('3', '4', '5') THEN '3-5 years'
    WHEN year = 2019 AND raw_answer IN ('6', '7', ' 8', '9', '10') THEN '6-10 years'
    ELSE '10+ years'
  END AS years_professional_experience,
  count(*) AS respondents
FROM answers
GROUP BY ALL
