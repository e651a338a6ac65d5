-- uses: years_experience_per_type_of_role
SELECT CAST(0 AS BIGINT) AS line_number, '|year|years_professional_experience|with_analytics_title|without_analytics_title' AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY year DESC, years_professional_experience ASC) AS BIGINT),
  CAST(row_number() OVER (ORDER BY year DESC, years_professional_experience ASC) - 1 AS VARCHAR) || '|' ||
  CAST(year AS VARCHAR) || '|' || years_professional_experience || '|' ||
  CAST(with_analytics_title AS VARCHAR) || '|' || CAST(without_analytics_title AS VARCHAR)
FROM years_experience_per_type_of_role
