-- Each stage's mean headway in the three parts of the day.
-- uses: stats_prepare
SELECT phase, branch_code, avg(oaf) FILTER (start_hour BETWEEN 7 AND 10) AS morning,
    avg(oaf) FILTER (start_hour BETWEEN 11 AND 14) AS midday, avg(oaf) FILTER (start_hour BETWEEN 15 AND 18) AS evening
FROM stats_prepare WHERE oaf > 0 AND branch_code <> '' GROUP BY ALL HAVING morning + midday + evening IS NOT NULL
