WITH cells AS (
  SELECT year, 'titles' AS col, titles AS a FROM fact
  UNION ALL SELECT year, 'development_environments', development_environments FROM fact
  UNION ALL SELECT year, 'development_languages_used', development_languages_used FROM fact
  UNION ALL SELECT year, 'development_languages_wanted', development_languages_wanted FROM fact
  UNION ALL SELECT year, 'databases_used', databases_used FROM fact
  UNION ALL SELECT year, 'databases_wanted', databases_wanted FROM fact
)
SELECT year, col AS "column", count(*) AS rows,
  count(*) FILTER (WHERE list_contains(a, '')) AS empty_token_rows,
  count(*) FILTER (WHERE len(list_filter(a, lambda x: starts_with(x, ' ') OR ends_with(x, ' '))) > 0) AS padded_token_rows,
  count(*) FILTER (WHERE len(list_distinct(a)) < len(a)) AS repeated_token_rows
FROM cells
GROUP BY year, col
