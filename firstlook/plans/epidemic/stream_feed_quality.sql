WITH messages AS (
    SELECT update_id, published_at::DATE AS published_day, withdrawn, try_cast(date AS DATE) AS day,
           coalesce(location IS NOT NULL AND strftime(day, '%Y-%m-%d') = date, false) AS is_valid,
           is_valid AND NOT withdrawn AS in_force,
           if(isnan(new_deaths), NULL, new_deaths) AS deaths
    FROM epidemic_updates
)
SELECT published_day, count(*) AS n_deliveries, count(DISTINCT update_id) AS n_updates,
       count(DISTINCT update_id) FILTER (NOT is_valid) AS n_invalid,
       count(DISTINCT update_id) FILTER (is_valid AND withdrawn) AS n_withdrawn,
       count(DISTINCT update_id) FILTER (in_force AND day < published_day) AS n_backdated,
       count(DISTINCT update_id) FILTER (in_force AND deaths IS NULL) AS n_missing_deaths,
       count(DISTINCT update_id) FILTER (in_force AND deaths < 0) AS n_negative_deaths
FROM messages
GROUP BY published_day
