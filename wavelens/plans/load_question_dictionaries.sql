SELECT CAST(year AS INTEGER) AS year, CAST(ordinal AS INTEGER) AS ordinal,
  lower(left("column", 1) || regexp_replace(substr("column", 2), '([A-Z])', '_\1', 'g')) AS column_name,
  question_text
FROM wave_questions
