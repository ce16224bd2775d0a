-- Landed files each active control row would load next.
WITH files AS (
    SELECT file_path, max(landed_at) AS landed_at FROM landing_lines GROUP BY file_path
), ctl AS (
    SELECT * FROM file_control WHERE lower(trim(is_active)) = 'true'
), loaded AS (
    SELECT 'dim_city' AS t, source_file AS p FROM dim_city
    UNION SELECT 'fact_passenger_summary', source_file FROM fact_passenger_summary
    UNION SELECT 'dim_repeat_trip_distribution', source_file FROM dim_repeat_trip_distribution
    UNION SELECT 'monthly_target_trips', source_file FROM monthly_target_trips
    UNION SELECT 'monthly_target_new_passengers', source_file FROM monthly_target_new_passengers
    UNION SELECT 'city_target_passenger_rating', source_file FROM city_target_passenger_rating
)
SELECT c.metadata_id, lower(c.bronze_table_name) AS bronze_table_name, f.file_path, f.landed_at
FROM ctl c
JOIN files f
  ON starts_with(f.file_path, c.file_path)
 AND strpos(substr(f.file_path, length(c.file_path) + 1), '/') = 0
 AND substr(f.file_path, length(c.file_path) + 1) GLOB c.file_pattern
WHERE NOT EXISTS (
    SELECT 1 FROM loaded l WHERE l.t = lower(c.bronze_table_name) AND l.p = f.file_path
)
