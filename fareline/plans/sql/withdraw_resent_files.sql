-- Files whose lines all equal those of a file loaded before them, per table.
WITH lines AS (
    SELECT DISTINCT 'dim_city' AS table_name, source_file, file_row_num, load_timestamp, [city_id, city_name] AS line FROM dim_city
    UNION ALL SELECT DISTINCT 'fact_passenger_summary', source_file, file_row_num, load_timestamp, [month, city_id, new_passengers, repeat_passenger, total_passengers] FROM fact_passenger_summary
    UNION ALL SELECT DISTINCT 'dim_repeat_trip_distribution', source_file, file_row_num, load_timestamp, [month, city_id, trip_count, repeat_passenger_count] FROM dim_repeat_trip_distribution
    UNION ALL SELECT DISTINCT 'monthly_target_trips', source_file, file_row_num, load_timestamp, [month::VARCHAR, city_id, total_target_trips::VARCHAR] FROM monthly_target_trips
    UNION ALL SELECT DISTINCT 'monthly_target_new_passengers', source_file, file_row_num, load_timestamp, [month, city_id, target_new_passengers] FROM monthly_target_new_passengers
    UNION ALL SELECT DISTINCT 'city_target_passenger_rating', source_file, file_row_num, load_timestamp, [city_id, target_avg_passenger_rating] FROM city_target_passenger_rating
), files AS (
    SELECT table_name, source_file, min(load_timestamp) AS loaded, md5(CAST(list({'n': file_row_num, 'line': line} ORDER BY file_row_num) AS VARCHAR)) AS content
    FROM lines GROUP BY ALL
), sizes AS (
    SELECT 'dim_city' AS table_name, source_file, count(*) AS n FROM dim_city GROUP BY ALL
    UNION ALL SELECT 'fact_passenger_summary', source_file, count(*) FROM fact_passenger_summary GROUP BY ALL
    UNION ALL SELECT 'dim_repeat_trip_distribution', source_file, count(*) FROM dim_repeat_trip_distribution GROUP BY ALL
    UNION ALL SELECT 'monthly_target_trips', source_file, count(*) FROM monthly_target_trips GROUP BY ALL
    UNION ALL SELECT 'monthly_target_new_passengers', source_file, count(*) FROM monthly_target_new_passengers GROUP BY ALL
    UNION ALL SELECT 'city_target_passenger_rating', source_file, count(*) FROM city_target_passenger_rating GROUP BY ALL
), ranked AS (
    SELECT *, first_value(source_file) OVER (PARTITION BY table_name, content ORDER BY loaded, source_file) AS kept_file FROM files
)
SELECT table_name, source_file, kept_file, n AS rows_removed
FROM ranked JOIN sizes USING (table_name, source_file)
WHERE source_file <> kept_file
