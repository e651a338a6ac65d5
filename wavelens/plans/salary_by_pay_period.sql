WITH w AS (
  SELECT 2018 AS year,
    CASE WHEN SalaryType IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SalaryType END AS pay_period,
    CASE WHEN regexp_full_match(ConvertedSalary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(ConvertedSalary AS DOUBLE) END AS v
  FROM wave_2018_responses
  UNION ALL
  SELECT 2019,
    CASE WHEN PayPeriod IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE PayPeriod END,
    CASE WHEN regexp_full_match(ConvertedComp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(ConvertedComp AS DOUBLE) END
  FROM wave_2019_responses
),
ranked AS (
  SELECT year, pay_period, v,
    row_number() OVER (PARTITION BY year, pay_period ORDER BY v) AS r,
    count(*) OVER (PARTITION BY year, pay_period) AS n
  FROM w WHERE v IS NOT NULL
)
SELECT CAST(year AS INTEGER) AS year, pay_period, n AS salaried, v AS median_salary_usd
FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
