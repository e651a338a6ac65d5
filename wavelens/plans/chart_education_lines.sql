-- uses: analytics_titles_by_education_level
SELECT CAST(year AS INTEGER) AS x, 0 AS series_index, 'Without analytics roles' AS series,
  percent_without_analytics_with_advanced_degrees AS value
FROM analytics_titles_by_education_level
UNION ALL
SELECT CAST(year AS INTEGER), 1, 'With analytics roles', percent_analytics_with_advanced_degrees
FROM analytics_titles_by_education_level
