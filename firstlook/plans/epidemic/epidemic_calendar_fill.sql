WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
), calendar AS (
    SELECT location,
           unnest(generate_series(min(date), (SELECT max(date) FROM panel), INTERVAL 1 DAY))::DATE
               AS date
    FROM panel
    GROUP BY location
), cases AS (
    SELECT location, date, date AS cases_date, total_cases FROM panel WHERE total_cases IS NOT NULL
), deaths AS (
    SELECT location, date, date AS deaths_date, total_deaths
    FROM panel
    WHERE total_deaths IS NOT NULL
)
SELECT location, date, (location, date) IN (SELECT location, date FROM panel) AS reported,
       total_cases, date - cases_date AS cases_age_days,
       total_deaths, date - deaths_date AS deaths_age_days
FROM calendar
ASOF LEFT JOIN cases USING (location, date)
ASOF LEFT JOIN deaths USING (location, date)
