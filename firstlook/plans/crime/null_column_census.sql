SELECT count(*) FILTER (value > 0) AS gappy_columns, count(*) FILTER (value = 0) AS complete_columns
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM crime_months) ON COLUMNS(*))
