WITH sets AS (
  SELECT row_number() OVER () AS rid, year,
    list_distinct(list_filter(list_transform(titles, lambda x: trim(x, ' ')), lambda x: x NOT IN ('', 'Unset'))) AS s
  FROM fact
),
tokens AS (SELECT rid, year, unnest(s) AS t FROM sets)
SELECT a.year, a.t AS title_a, b.t AS title_b, count(*) AS respondents
FROM tokens a JOIN tokens b ON a.rid = b.rid AND a.t < b.t
GROUP BY a.year, a.t, b.t
