-- Builds every release's whole panel, and ranks its latest date.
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
    SELECT *, false AS withdrawn, TIMESTAMP '-infinity' AS published_at FROM panel
    UNION ALL BY NAME
    SELECT * FROM valid_updates
), winners AS (
    SELECT DISTINCT ON (release_day, location, date) *
    FROM (SELECT DISTINCT published_at::DATE AS release_day FROM valid_updates)
    JOIN versions ON published_at::DATE <= release_day
    ORDER BY published_at DESC, update_id DESC
), latest AS (
    SELECT * FROM winners WHERE NOT withdrawn
    QUALIFY date = max(date) OVER (PARTITION BY release_day)
)
SELECT release_day,
       row_number() OVER (PARTITION BY release_day ORDER BY total_deaths DESC, location)
           AS position,
       date, location, total_deaths
FROM latest
WHERE location <> 'World' AND total_deaths IS NOT NULL
QUALIFY position <= 5
