WITH us AS (
  SELECT year, has_analytics_title, annual_salary_usd AS v FROM fact WHERE country = 'United States'
),
ranked AS (
  SELECT year, has_analytics_title, v,
    row_number() OVER (PARTITION BY year, has_analytics_title ORDER BY v) AS r,
    count(*) OVER (PARTITION BY year, has_analytics_title) AS n
  FROM us WHERE v IS NOT NULL
),
med AS (SELECT year, has_analytics_title, v FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT))
SELECT
  y.year,
  max(m.v) FILTER (WHERE m.has_analytics_title) AS with_analytics_roles,
  max(m.v) FILTER (WHERE NOT m.has_analytics_title) AS without_analytics_roles
FROM (SELECT DISTINCT year FROM us) y
LEFT JOIN med m ON m.year = y.year
GROUP BY y.year
