SELECT path,
  regexp_extract(regexp_extract(path, '[^/]*$'), '^survey_(.+)_([0-9]{4})\.zip$', 1) AS survey_id,
  CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^survey_(.+)_([0-9]{4})\.zip$', 2) AS INTEGER) AS year
FROM stored_files
WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), 'survey_(.+)_([0-9]{4})\.zip')
