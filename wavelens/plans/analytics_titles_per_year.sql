SELECT
  year,
  total_respondents,
  analytics_titles,
  analytics_titles - analytics_titles_only AS analytics_and_other_titles,
  analytics_titles_only,
  CAST((20000 * analytics_titles + total_respondents) // (2 * total_respondents) AS DOUBLE) / 100.0 AS percent_analytics_titles,
  CAST((20000 * (analytics_titles - analytics_titles_only) + total_respondents) // (2 * total_respondents) AS DOUBLE) / 100.0 AS percent_analytics_and_other_titles,
  CAST((20000 * analytics_titles_only + total_respondents) // (2 * total_respondents) AS DOUBLE) / 100.0 AS percent_analytics_titles_only
FROM (
  SELECT
    year,
    count(*) AS total_respondents,
    count(*) FILTER (WHERE has_analytics_title) AS analytics_titles,
    count(*) FILTER (WHERE has_analytics_title_only) AS analytics_titles_only
  FROM fact
  GROUP BY year
) t
