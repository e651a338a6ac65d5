WITH a AS (
  SELECT page_id, unnest(regexp_extract_all(html, '<[aA]((?:\s[^>]*)?)>Download Full Data Set \(CSV\)</[aA]\s*>', 1)) AS attrs
  FROM index_pages
),
f AS (
  SELECT page_id,
    regexp_extract(attrs, '(?i)(?:^|\s)data-year\s*=\s*"([^"]*)"', 1) AS year_text,
    replace(regexp_extract(attrs, '(?i)(?:^|\s)href\s*=\s*"([^"]*)"', 1), '&amp;', '&') AS href
  FROM a
),
pairs AS (
  SELECT page_id, year_text, unnest(string_split(regexp_extract(href, '^[^?#]*\?([^#]*)', 1), '&')) AS pair,
    generate_subscripts(string_split(regexp_extract(href, '^[^?#]*\?([^#]*)', 1), '&'), 1) AS pos
  FROM f
  WHERE regexp_full_match(year_text, '[0-9]+')
),
ids AS (
  SELECT page_id, year_text, pos, url_decode(replace(substr(pair, strpos(pair, '=') + 1), '+', ' ')) AS id
  FROM pairs
  WHERE strpos(pair, '=') > 0 AND url_decode(replace(split_part(pair, '=', 1), '+', ' ')) = 'id'
)
SELECT DISTINCT page_id, CAST(year_text AS INTEGER) AS year, arg_max(id, pos) AS survey_id
FROM ids
WHERE trim(id) <> '' AND CAST(year_text AS INTEGER) >= 2017
GROUP BY page_id, year_text
