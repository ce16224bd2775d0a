WITH ranked AS (
    SELECT t.*, c.city_name,
           row_number() OVER (
               PARTITION BY t.row_id
               ORDER BY (c.load_timestamp < t.date::TIMESTAMP) DESC,
                        CASE WHEN c.load_timestamp < t.date::TIMESTAMP THEN c.load_timestamp END DESC,
                        c.load_timestamp, c.source_file DESC, c.file_row_num DESC
           ) AS place
    FROM (SELECT *, row_number() OVER () AS row_id FROM fact_trips) t
    LEFT JOIN dim_city c ON c.city_id = t.city_id AND t.date IS NOT NULL
)
SELECT trip_id, date, city_id, passenger_type, distance_travelled_km, fare_amount,
       passenger_rating, driver_rating, city_name
FROM ranked
WHERE place = 1
