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
)
SELECT * FROM panel ANTI JOIN (FROM valid_updates WHERE withdrawn) USING (location, date)
