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
),
announced AS (
  SELECT DISTINCT page_id, CAST(year_text AS INTEGER) AS year, arg_max(id, pos) AS survey_id
  FROM ids
  WHERE trim(id) <> ''
  GROUP BY page_id, year_text
)
,
archives AS (
  SELECT path,
    regexp_extract(regexp_extract(path, '[^/]*$'), '^survey_(.+)_([0-9]{4})\.zip$', 1) AS survey_id,
    CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^survey_(.+)_([0-9]{4})\.zip$', 2) AS INTEGER) AS year
  FROM stored_files
  WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), 'survey_(.+)_([0-9]{4})\.zip')
),
ok AS (
  SELECT m.path, a.year, a.survey_id, m.position, m.member_name,
    CASE WHEN contains(m.member_name, 'schema') THEN 'questions' ELSE 'responses' END AS kind
  FROM archive_members m JOIN archives a ON a.path = m.path
  WHERE m.member_name IN (
    'survey_results_public.csv',
    'survey_results_schema.csv',
    CAST(a.year AS VARCHAR) || ' Developer Survey Results.csv',
    CAST(a.year AS VARCHAR) || ' Developer Survey Responses.csv',
    CAST(a.year AS VARCHAR) || ' Developer Survey Results/' || CAST(a.year AS VARCHAR) || ' Developer Survey Responses.csv'
  )
),
members AS (
  SELECT path, year, survey_id, position, member_name, kind,
    position = max(position) OVER (PARTITION BY path, kind) AS chosen
  FROM ok
),
years AS (SELECT year FROM announced UNION SELECT year FROM archives)
SELECT y.year,
  (SELECT count(DISTINCT survey_id) FROM announced a2 WHERE a2.year = y.year) AS announced_ids,
  (SELECT count(*) FROM archives s WHERE s.year = y.year) AS stored_archives,
  coalesce((SELECT bool_or(kind = 'responses') FROM members m WHERE m.year = y.year AND chosen), false) AS has_responses,
  coalesce((SELECT bool_or(kind = 'questions') FROM members m WHERE m.year = y.year AND chosen), false) AS has_dictionary,
  coalesce((SELECT bool_or(kind = 'responses') FROM members m WHERE m.year = y.year AND chosen), false) AS loadable
FROM years y
