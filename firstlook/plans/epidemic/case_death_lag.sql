WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
), shifted AS (
    SELECT location, date + lag_days::INTEGER AS date, lag_days, new_cases AS cases
    FROM (SELECT *, unnest(range(29)) AS lag_days FROM panel WHERE new_cases >= 0)
), lags AS (
    SELECT location, lag_days, count(*) AS n_pairs, corr(cases, new_deaths) AS r
    FROM shifted JOIN panel USING (location, date)
    WHERE new_deaths >= 0
    GROUP BY location, lag_days
    HAVING count(*) >= 14 AND min(cases) < max(cases) AND min(new_deaths) < max(new_deaths)
), best AS (
    SELECT *
    FROM (SELECT * FROM lags QUALIFY r >= max(r) OVER (PARTITION BY location) - 1e-9)
    QUALIFY lag_days = min(lag_days) OVER (PARTITION BY location)
)
SELECT * FROM (SELECT DISTINCT location FROM panel) LEFT JOIN best USING (location)
