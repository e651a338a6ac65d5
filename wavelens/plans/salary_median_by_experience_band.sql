WITH ranked AS (
  SELECT year, years_professional_experience, has_analytics_title, annual_salary_usd AS v,
    row_number() OVER (PARTITION BY year, years_professional_experience, has_analytics_title ORDER BY annual_salary_usd) AS r,
    count(*) OVER (PARTITION BY year, years_professional_experience, has_analytics_title) AS n
  FROM fact WHERE annual_salary_usd IS NOT NULL AND years_professional_experience IS NOT NULL
)
SELECT year, years_professional_experience, has_analytics_title, n AS salaried, v AS median_salary
FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
