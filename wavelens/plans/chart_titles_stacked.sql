-- uses: analytics_titles_per_year
SELECT CAST(year AS INTEGER) AS x, 0 AS series_index, 'Analytics and other roles' AS series,
  percent_analytics_and_other_titles AS value, CAST(0.0 AS DOUBLE) AS bottom
FROM analytics_titles_per_year
UNION ALL
SELECT CAST(year AS INTEGER), 1, 'Analytics roles only', percent_analytics_titles_only,
  CAST(coalesce(percent_analytics_and_other_titles, 0.0) AS DOUBLE)
FROM analytics_titles_per_year
