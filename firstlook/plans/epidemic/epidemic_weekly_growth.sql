WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
), counts AS (
    SELECT location, date, measure, value
    FROM panel UNPIVOT INCLUDE NULLS (value FOR measure IN (new_cases, new_deaths))
), past AS (
    SELECT location, date + age::INTEGER AS date, measure, age, value AS used
    FROM (SELECT *, unnest(range(14)) AS age FROM counts WHERE value >= 0)
)
SELECT location, date, measure, count(used) FILTER (age < 7) AS n_days,
       avg(used) FILTER (age < 7) AS week_mean, avg(used) FILTER (age >= 7) AS prior_mean,
       week_mean / nullif(prior_mean, 0) AS growth
FROM counts LEFT JOIN past USING (location, date, measure)
GROUP BY location, date, measure
