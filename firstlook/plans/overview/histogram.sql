WITH cells AS (
    SELECT 'hom_doloso' AS series, hom_doloso::DOUBLE AS x FROM crime_months
    WHERE hom_doloso IS NOT NULL
    UNION ALL
    SELECT 'new_deaths', new_deaths FROM epidemic_days WHERE NOT isnan(new_deaths)
    UNION ALL
    SELECT 'new_deaths_clean', new_deaths FROM epidemic_days
    WHERE NOT isnan(new_deaths) AND new_deaths >= 0
), ranges AS (
    SELECT series, min(x) - if(min(x) = max(x), 0.5, 0) AS a,
           max(x) + if(min(x) = max(x), 0.5, 0) AS b, unnest(range(10)) AS bin
    FROM cells
    GROUP BY series
), bins AS (
    SELECT series, bin, a + bin * ((b - a) / 10) AS lo,
           if(bin = 9, b, a + (bin + 1) * ((b - a) / 10)) AS hi
    FROM ranges
)
SELECT series, bin, lo, hi, count(*) FILTER (x >= lo AND (x < hi OR bin = 9)) AS n
FROM bins JOIN cells USING (series)
GROUP BY ALL
