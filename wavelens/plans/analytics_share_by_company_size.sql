SELECT year, company_size, count(*) AS respondents, count(*) FILTER (WHERE has_analytics_title) AS analytics,
  CAST(count(*) FILTER (WHERE has_analytics_title) AS DOUBLE) / count(*) AS share
FROM fact
GROUP BY year, company_size
