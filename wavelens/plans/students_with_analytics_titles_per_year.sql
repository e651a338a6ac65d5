SELECT
  year,
  CAST(count(*) FILTER (WHERE has_analytics_title) AS DOUBLE) / count(*) AS students_with_analytics_titles,
  CAST(count(*) FILTER (WHERE NOT has_analytics_title) AS DOUBLE) / count(*) AS students_without_analytics_titles
FROM fact
WHERE student AND year > 2017
GROUP BY year
ORDER BY year
