WITH totals AS (SELECT year, count(*) AS n FROM fact GROUP BY year),
tokens AS (SELECT year, unnest(list_distinct(titles)) AS title FROM fact)
SELECT t.year, t.title, count(*) AS respondents, CAST(count(*) AS DOUBLE) / max(y.n) AS share
FROM tokens t JOIN totals y ON y.year = t.year
GROUP BY t.year, t.title
