WITH tokens AS (
  SELECT year, country,
    unnest(list_distinct(list_filter(list_transform(development_languages_used, lambda x: trim(x, ' ')), lambda x: x NOT IN ('', 'Unset')))) AS language
  FROM fact WHERE country IS NOT NULL
),
counted AS (SELECT year, country, language, count(*) AS respondents FROM tokens GROUP BY year, country, language),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, country ORDER BY respondents DESC, language ASC) AS rank FROM counted
)
SELECT year, country, CAST(rank AS INTEGER) AS rank, language, respondents FROM ranked WHERE rank <= 3
