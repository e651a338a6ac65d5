WITH s AS (
  SELECT 2017 AS year, SubmittedAt AS t FROM wave_2017_responses
  UNION ALL SELECT 2018, SubmittedAt FROM wave_2018_responses
  UNION ALL SELECT 2019, SubmittedAt FROM wave_2019_responses
),
parsed AS (
  SELECT year, try_strptime(t, '%Y-%m-%d %H:%M:%S') AS ts
  FROM s
  WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT CAST(year AS INTEGER) AS year, date_trunc('hour', ts) AS window_start, count(*) AS responses
FROM parsed
WHERE ts IS NOT NULL
GROUP BY ALL
