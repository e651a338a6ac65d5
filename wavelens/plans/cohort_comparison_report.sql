WITH ranked AS (
  SELECT year, has_analytics_title, annual_salary_usd AS v,
    row_number() OVER (PARTITION BY year, has_analytics_title ORDER BY annual_salary_usd) AS r,
    count(*) OVER (PARTITION BY year, has_analytics_title) AS n
  FROM fact WHERE annual_salary_usd IS NOT NULL
),
med AS (SELECT year, has_analytics_title, v FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT)),
c AS (
  SELECT year, has_analytics_title,
    count(*) AS respondents,
    count(*) FILTER (WHERE education_level IN ('Masters', 'Advanced')) AS adv,
    count(*) FILTER (WHERE employment_status = 'Employed full-time') AS full_time,
    count(*) FILTER (WHERE student) AS students,
    count(*) FILTER (WHERE years_professional_experience = '10+ years') AS ten_plus,
    count(years_professional_experience) AS banded
  FROM fact
  GROUP BY year, has_analytics_title
)
SELECT c.year, c.has_analytics_title, c.respondents,
  CAST(c.respondents AS DOUBLE) / sum(c.respondents) OVER (PARTITION BY c.year) AS share_of_wave,
  m.v AS median_salary_usd,
  CAST(adv AS DOUBLE) / respondents AS advanced_degree_share,
  CAST(full_time AS DOUBLE) / respondents AS full_time_share,
  CAST(students AS DOUBLE) / respondents AS student_share,
  CAST(ten_plus AS DOUBLE) / nullif(banded, 0) AS ten_plus_years_share
FROM c LEFT JOIN med m ON m.year = c.year AND m.has_analytics_title = c.has_analytics_title
