WITH ranked AS (
  SELECT year, country, annual_salary_usd AS v,
    row_number() OVER (PARTITION BY year, country ORDER BY annual_salary_usd) AS r,
    count(*) OVER (PARTITION BY year, country) AS n
  FROM fact WHERE annual_salary_usd IS NOT NULL
)
SELECT year, country, n AS salaried, v AS median_salary
FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
