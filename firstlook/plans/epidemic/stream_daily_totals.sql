WITH valid_updates AS (
    SELECT DISTINCT update_id, published_at, withdrawn, iso_code, location,
           try_cast(date AS DATE) AS date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_updates AS feed
    WHERE location IS NOT NULL AND strftime(try_cast(feed.date AS DATE), '%Y-%m-%d') = feed.date
), winners AS (
    SELECT DISTINCT ON (location, date) * FROM valid_updates
    ORDER BY published_at DESC, update_id DESC
)
SELECT date, count(*) AS n_locations, coalesce(sum(new_cases), 0) AS new_cases,
       coalesce(sum(new_deaths), 0) AS new_deaths
FROM winners
WHERE NOT withdrawn AND location <> 'World'
GROUP BY date
