WITH tokens AS (
  SELECT year, has_analytics_title,
    unnest(list_distinct(list_filter(list_transform(development_environments, lambda x: trim(x, ' ')), lambda x: x NOT IN ('', 'Unset')))) AS editor
  FROM fact
)
SELECT year, editor,
  count(*) FILTER (WHERE has_analytics_title) AS with_analytics_title,
  count(*) FILTER (WHERE NOT has_analytics_title) AS without_analytics_title
FROM tokens
GROUP BY year, editor
