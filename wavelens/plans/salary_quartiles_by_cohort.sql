WITH ranked AS (
  SELECT year, has_analytics_title, annual_salary_usd AS v,
    row_number() OVER (PARTITION BY year, has_analytics_title ORDER BY annual_salary_usd) AS r,
    count(*) OVER (PARTITION BY year, has_analytics_title) AS n
  FROM fact WHERE annual_salary_usd IS NOT NULL
)
SELECT year, has_analytics_title, max(n) AS n,
  max(v) FILTER (WHERE r = CAST(ceil(n / 4.0) AS BIGINT)) AS p25,
  max(v) FILTER (WHERE r = CAST(ceil(n / 2.0) AS BIGINT)) AS p50,
  max(v) FILTER (WHERE r = CAST(ceil(3 * n / 4.0) AS BIGINT)) AS p75
FROM ranked
GROUP BY year, has_analytics_title
