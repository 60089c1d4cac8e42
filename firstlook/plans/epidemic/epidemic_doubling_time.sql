WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
), lines AS (
    SELECT location, date_trunc('month', date)::DATE AS month_start, count(*) AS n_days,
           if(count(*) > 1, regr_slope(log2(total_cases), day(date)), NULL) AS fitted
    FROM panel
    WHERE total_cases > 0
    GROUP BY location, month_start
)
SELECT location, month_start, n_days, if(abs(fitted) < 1e-9, 0, fitted) AS slope,
       if(slope > 0, 1 / slope, NULL) AS doubling_days
FROM lines
