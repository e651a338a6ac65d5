SELECT
  year,
  years_professional_experience,
  count(*) FILTER (WHERE has_analytics_title) AS with_analytics_title,
  count(*) FILTER (WHERE NOT has_analytics_title) AS without_analytics_title
FROM fact
WHERE years_professional_experience IS NOT NULL
GROUP BY year, years_professional_experience
ORDER BY year DESC, years_professional_experience ASC
