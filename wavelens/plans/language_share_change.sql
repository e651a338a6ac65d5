WITH sets AS (
  SELECT year, list_distinct(list_filter(list_transform(development_languages_used, lambda x: trim(x, ' ')), lambda x: x NOT IN ('', 'Unset'))) AS s
  FROM fact
),
reporting AS (SELECT year, count(*) FILTER (WHERE len(s) > 0) AS n FROM sets GROUP BY year),
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS prev_year FROM (SELECT DISTINCT year FROM fact) d),
shares AS (
  SELECT t.year, t.language, CAST(count(*) AS DOUBLE) / max(r.n) AS share
  FROM (SELECT year, unnest(s) AS language FROM sets) t JOIN reporting r ON r.year = t.year
  GROUP BY t.year, t.language
)
SELECT c.year, c.language, c.share, p.share AS previous_share, c.share - p.share AS change
FROM shares c JOIN years y ON y.year = c.year
LEFT JOIN shares p ON p.year = y.prev_year AND p.language = c.language
