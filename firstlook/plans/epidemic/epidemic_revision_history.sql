WITH panel AS (
    SELECT iso_code, location, date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_days
), valid_updates AS (
    SELECT DISTINCT update_id, published_at, withdrawn, iso_code, location,
           try_cast(date AS DATE) AS date,
           if(isnan(COLUMNS('total_|new_')), NULL, COLUMNS('total_|new_'))
    FROM epidemic_updates AS feed
    WHERE location IS NOT NULL AND strftime(try_cast(feed.date AS DATE), '%Y-%m-%d') = feed.date
), versions AS (
    SELECT *, false AS withdrawn FROM panel
    UNION ALL BY NAME
    SELECT * FROM valid_updates
)
SELECT location, date, row_number() OVER history AS version, update_id, withdrawn,
       published_at AS valid_from, lead(published_at) OVER history AS valid_to,
       COLUMNS('total_|new_')
FROM versions
WINDOW history AS (PARTITION BY location, date ORDER BY published_at NULLS FIRST, update_id)
