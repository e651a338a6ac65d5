WITH archives AS (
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
)
SELECT path, year, survey_id, position, member_name, kind,
  position = max(position) OVER (PARTITION BY path, kind) AS chosen
FROM ok
