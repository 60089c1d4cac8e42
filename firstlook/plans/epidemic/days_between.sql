SELECT DISTINCT update_id, location, day AS date, published_at::DATE AS published_day,
       published_day - day AS delay_days
FROM (SELECT * RENAME (date AS text), try_cast(date AS DATE) AS day FROM epidemic_updates)
WHERE location IS NOT NULL AND strftime(day, '%Y-%m-%d') = text
