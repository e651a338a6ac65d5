SELECT year, country, count(*) AS responses, count(*) FILTER (WHERE has_analytics_title) AS analytics
FROM fact
GROUP BY year, country
