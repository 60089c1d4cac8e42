SELECT count(*) AS rows_before, count(*) FILTER (new_deaths < 0) AS rows_dropped,
       rows_before - rows_dropped AS rows_after
FROM epidemic_days
