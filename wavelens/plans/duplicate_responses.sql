SELECT 2017 AS year, Respondent AS respondent, count(*) AS rows, count(DISTINCT t) AS versions
FROM wave_2017_responses t GROUP BY Respondent HAVING count(*) > 1
UNION ALL
SELECT 2018, Respondent, count(*), count(DISTINCT t)
FROM wave_2018_responses t GROUP BY Respondent HAVING count(*) > 1
UNION ALL
SELECT 2019, Respondent, count(*), count(DISTINCT t)
FROM wave_2019_responses t GROUP BY Respondent HAVING count(*) > 1
