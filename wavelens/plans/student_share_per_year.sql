SELECT year, count(*) AS respondents, count(*) FILTER (WHERE student) AS students,
  CAST(count(*) FILTER (WHERE student) AS DOUBLE) / count(*) AS share
FROM fact
GROUP BY year
