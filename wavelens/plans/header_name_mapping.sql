WITH h AS (
  SELECT CAST(substr(table_name, 6, 4) AS INTEGER) AS year, CAST(column_index - 1 AS INTEGER) AS position, column_name AS header
  FROM duckdb_columns()
  WHERE table_name IN ('wave_2017_responses', 'wave_2018_responses', 'wave_2019_responses')
),
n AS (
  SELECT year, position, header,
    CASE WHEN contains(header, 'Unnamed') OR trim(header) = '' THEN 'col_' || position || '_unnamed'
      ELSE lower(left(header, 1) || regexp_replace(substr(header, 2), '([A-Z])', '_\1', 'g')) END AS column_name
  FROM h
)
SELECT year, position, header, column_name, count(*) OVER (PARTITION BY year, column_name) > 1 AS collides
FROM n
