WITH raw AS (
  SELECT 2017 AS year, count(*) AS raw_rows FROM wave_2017_responses
  UNION ALL SELECT 2018, count(*) FROM wave_2018_responses
  UNION ALL SELECT 2019, count(*) FROM wave_2019_responses
),
f AS (
  SELECT year, count(*) AS fact_rows,
    count(*) FILTER (WHERE has_analytics_title) AS analytics_any,
    count(*) FILTER (WHERE has_analytics_title_only) AS analytics_only,
    count(*) FILTER (WHERE has_analytics_title_only AND NOT has_analytics_title) AS only_without_any,
    count(*) FILTER (WHERE titles = ['Unset']) AS unset_titles,
    count(*) FILTER (WHERE has_analytics_title IS NULL OR has_analytics_title_only IS NULL) AS null_flags
  FROM fact GROUP BY year
)
SELECT CAST(raw.year AS INTEGER) AS year, raw_rows, coalesce(fact_rows, 0) AS fact_rows,
  coalesce(analytics_any, 0) AS analytics_any, coalesce(analytics_only, 0) AS analytics_only,
  coalesce(only_without_any, 0) AS only_without_any, coalesce(unset_titles, 0) AS unset_titles,
  coalesce(null_flags, 0) AS null_flags
FROM raw LEFT JOIN f ON f.year = raw.year
