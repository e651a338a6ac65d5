-- uses: analytics_titles_per_year, analytics_salary_per_year, analytics_titles_by_education_level
SELECT 'titles_stacked' AS chart, CAST(0.0 AS DOUBLE) AS y_min,
  1.5 * max(CASE WHEN percent_analytics_and_other_titles IS NULL AND percent_analytics_titles_only IS NULL THEN NULL
                 ELSE coalesce(percent_analytics_and_other_titles, 0) + coalesce(percent_analytics_titles_only, 0) END) AS y_max
FROM analytics_titles_per_year
UNION ALL
SELECT 'salary_lines', CAST(0.0 AS DOUBLE), 1.5 * max(greatest(with_analytics_roles, without_analytics_roles))
FROM analytics_salary_per_year
UNION ALL
SELECT 'education_lines', CAST(0.0 AS DOUBLE),
  1.5 * max(greatest(percent_analytics_with_advanced_degrees, percent_without_analytics_with_advanced_degrees))
FROM analytics_titles_by_education_level
