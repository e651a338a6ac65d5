WITH sizes AS (
  SELECT year, count(*) FILTER (WHERE has_analytics_title) AS a, count(*) FILTER (WHERE NOT has_analytics_title) AS o
  FROM fact GROUP BY year
),
tokens AS (
  SELECT year, has_analytics_title,
    unnest(list_distinct(list_filter(list_transform(development_languages_used, lambda x: trim(x, ' ')), lambda x: x NOT IN ('', 'Unset')))) AS language
  FROM fact
),
c AS (
  SELECT year, language,
    count(*) FILTER (WHERE has_analytics_title) AS with_analytics_title,
    count(*) FILTER (WHERE NOT has_analytics_title) AS without_analytics_title
  FROM tokens GROUP BY year, language
)
SELECT c.year, c.language, c.with_analytics_title, c.without_analytics_title,
  CAST(c.with_analytics_title AS DOUBLE) / nullif(s.a, 0) AS share_with,
  CAST(c.without_analytics_title AS DOUBLE) / nullif(s.o, 0) AS share_without
FROM c JOIN sizes s ON s.year = c.year
