-- Trip ids on more than one row, with the number of distinct whole-row versions.
WITH v AS (
    SELECT trip_id, date, city_id, passenger_type, distance_travelled_km, fare_amount,
           passenger_rating, driver_rating, count(*) AS n
    FROM fact_trips
    WHERE trip_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
)
SELECT trip_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS versions,
       count(*) > 1 AS conflicting
FROM v
GROUP BY trip_id
HAVING sum(n) > 1
