-- Trips and target rows per city and yyyy-MM.
WITH keyed AS (
    SELECT city_id, strftime(date, '%Y-%m') AS month, 1 AS a, 0 AS b, 0 AS c FROM fact_trips
    UNION ALL SELECT city_id, strftime(month, '%Y-%m'), 0, 1, 0 FROM monthly_target_trips
    UNION ALL SELECT city_id, strftime(CAST(month AS DATE), '%Y-%m'), 0, 0, 1 FROM monthly_target_new_passengers
)
SELECT city_id, month, CAST(sum(a) AS BIGINT) AS trips, CAST(sum(b) AS BIGINT) AS trip_target_rows,
       CAST(sum(c) AS BIGINT) AS new_target_rows
FROM keyed
WHERE city_id IS NOT NULL AND month IS NOT NULL
GROUP BY 1, 2
