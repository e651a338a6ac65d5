WITH sets AS (
  SELECT year, list_distinct(list_filter(list_transform(databases_used, lambda x: trim(x, ' ')), lambda x: x NOT IN ('', 'Unset'))) AS s
  FROM fact
),
totals AS (SELECT year, count(*) AS n FROM fact GROUP BY year),
tokens AS (SELECT year, unnest(s) AS database FROM sets)
SELECT t.year, t.database, count(*) AS respondents, CAST(count(*) AS DOUBLE) / max(y.n) AS share
FROM tokens t JOIN totals y ON y.year = t.year
GROUP BY t.year, t.database
