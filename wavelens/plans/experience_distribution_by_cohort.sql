SELECT year, has_analytics_title, years_professional_experience, respondents,
  CAST(respondents AS DOUBLE) / sum(respondents) OVER (PARTITION BY year, has_analytics_title) AS share
FROM (
  SELECT year, has_analytics_title, years_professional_experience, count(*) AS respondents
  FROM fact
  WHERE years_professional_experience IS NOT NULL
  GROUP BY year, has_analytics_title, years_professional_experience
) t
