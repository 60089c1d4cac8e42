SELECT column_name, value, count(*) AS n, count(*) / (SELECT count(*) FROM listings) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
FROM (UNPIVOT listings ON room_type, neighbourhood, host_name INTO NAME column_name VALUE value)
GROUP BY column_name, value
