WITH answers AS (
  SELECT 2017 AS year,
    CASE WHEN FormalEducation IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE FormalEducation END AS raw_answer
  FROM wave_2017_responses
  UNION ALL
  SELECT 2018,
    CASE WHEN FormalEducation IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE FormalEducation END
  FROM wave_2018_responses
  UNION ALL
  SELECT 2019,
    CASE WHEN EdLevel IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE EdLevel END
  FROM wave_2019_responses
)
SELECT CAST(year AS INTEGER) AS year, raw_answer,
  CASE
    WHEN raw_answer IS NULL THEN NULL
    WHEN year = 2017 AND raw_answer = 'I prefer not to answer' THEN NULL
    WHEN year > 2017 AND contains(raw_answer, 'prefer not to answer') THEN NULL
    WHEN contains(raw_answer, 'never completed') THEN 'None'
    WHEN contains(raw_answer, 'Primary') THEN 'Primary'
    WHEN contains(raw_answer, 'Secondary') THEN 'High School'
    WHEN contains(raw_answer, 'Bachelor') THEN 'College'
    WHEN contains(raw_answer, 'Some college') THEN 'Some college'
    WHEN year > 2017 AND contains(raw_answer, 'Associate') THEN 'Some college'
    WHEN contains(raw_answer, 'Master') THEN 'Masters'
    WHEN contains(raw_answer, 'Doctoral') OR contains(raw_answer, 'Professional') THEN 'Advanced'
    WHEN year > 2017 AND contains(raw_answer, 'doctoral') THEN 'Advanced'
    ELSE raw_answer
  END AS education_level,
  count(*) AS respondents
FROM answers
GROUP BY ALL
