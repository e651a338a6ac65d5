SELECT year, employment_status, count(employment_status) AS respondants
FROM fact
GROUP BY year, employment_status
