WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
), counts AS (
    SELECT location, date, 'cases' AS measure, total_cases AS total, new_cases AS daily FROM panel
    UNION ALL
    SELECT location, date, 'deaths', total_deaths, new_deaths FROM panel
), day_before AS (
    SELECT location, date + 1 AS date, measure, total AS previous_total FROM counts
)
SELECT location, date, measure, previous_total, total, daily,
       total - previous_total - daily AS difference, total < previous_total AS fell
FROM counts JOIN day_before USING (location, date, measure)
WHERE fell OR difference <> 0
