WITH valid_updates AS (
    SELECT DISTINCT update_id, published_at, withdrawn, iso_code, location,
           try_cast(date AS DATE) AS date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_updates AS feed
    WHERE location IS NOT NULL AND strftime(try_cast(feed.date AS DATE), '%Y-%m-%d') = feed.date
), winners AS (
    SELECT DISTINCT ON (location, date) * FROM valid_updates
    ORDER BY published_at DESC, update_id DESC
), figures AS (
    SELECT location, date, total_deaths
    FROM winners
    WHERE NOT withdrawn AND location <> 'World' AND total_deaths IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY location)
)
SELECT row_number() OVER (ORDER BY total_deaths DESC, location) AS position, *
FROM figures
QUALIFY position <= 5
