SELECT year, titles, has_analytics_title, has_analytics_title_only, count(*) AS respondents
FROM fact
GROUP BY year, titles, has_analytics_title, has_analytics_title_only
