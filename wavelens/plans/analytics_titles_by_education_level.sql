SELECT
  year,
  CAST(count(*) FILTER (WHERE has_analytics_title AND education_level IN ('Masters', 'Advanced')) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE has_analytics_title), 0) AS percent_analytics_with_advanced_degrees,
  CAST(count(*) FILTER (WHERE NOT has_analytics_title AND education_level IN ('Masters', 'Advanced')) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE NOT has_analytics_title), 0) AS percent_without_analytics_with_advanced_degrees
FROM fact
GROUP BY year
