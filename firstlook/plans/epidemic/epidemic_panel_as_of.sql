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
), winners AS (
    SELECT DISTINCT ON (location, date) * FROM valid_updates
    WHERE published_at <= TIMESTAMP '2020-07-25 12:00:00'
    ORDER BY published_at DESC, update_id DESC
)
SELECT * FROM panel ANTI JOIN winners USING (location, date)
UNION ALL
SELECT iso_code, location, date, COLUMNS('total_|new_') FROM winners WHERE NOT withdrawn
