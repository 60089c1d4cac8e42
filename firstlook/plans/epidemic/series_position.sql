SELECT location, date, row_number() OVER (PARTITION BY location ORDER BY date) - 1 AS position,
       date - min(date) OVER (PARTITION BY location) AS calendar_day
FROM epidemic_days
