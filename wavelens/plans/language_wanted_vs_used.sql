WITH sets AS (
  SELECT year,
    list_distinct(list_filter(list_transform(development_languages_used, lambda x: trim(x, ' ')), lambda x: x NOT IN ('', 'Unset'))) AS u,
    list_distinct(list_filter(list_transform(development_languages_wanted, lambda x: trim(x, ' ')), lambda x: x NOT IN ('', 'Unset'))) AS w
  FROM fact
),
tokens AS (SELECT year, u, w, unnest(list_distinct(list_concat(u, w))) AS language FROM sets)
SELECT year, language,
  count(*) FILTER (WHERE list_contains(u, language)) AS used,
  count(*) FILTER (WHERE list_contains(w, language)) AS wanted,
  count(*) FILTER (WHERE list_contains(u, language) AND list_contains(w, language)) AS used_and_wanted,
  count(*) FILTER (WHERE list_contains(w, language) AND NOT list_contains(u, language)) AS wanted_not_used
FROM tokens
GROUP BY year, language
