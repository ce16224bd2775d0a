-- The bronze quality rules shipped with the package, and the overall result.
WITH checks AS (
SELECT 'null' AS check_type, 'fact_trips' AS table_name, 'trip_id' AS column_name, CAST(count(*) - count(trip_id) AS BIGINT) AS observed, CAST(0 AS BIGINT) AS threshold FROM fact_trips
UNION ALL
SELECT 'null' AS check_type, 'fact_trips' AS table_name, 'city_id' AS column_name, CAST(count(*) - count(city_id) AS BIGINT) AS observed, CAST(0 AS BIGINT) AS threshold FROM fact_trips
UNION ALL
SELECT 'null' AS check_type, 'fact_trips' AS table_name, 'date' AS column_name, CAST(count(*) - count(date) AS BIGINT) AS observed, CAST(0 AS BIGINT) AS threshold FROM fact_trips
UNION ALL
SELECT 'null' AS check_type, 'dim_city' AS table_name, 'city_id' AS column_name, CAST(count(*) - count(city_id) AS BIGINT) AS observed, CAST(0 AS BIGINT) AS threshold FROM dim_city
UNION ALL
SELECT 'null' AS check_type, 'monthly_target_trips' AS table_name, 'total_target_trips' AS column_name, CAST(count(*) - count(total_target_trips) AS BIGINT) AS observed, CAST(0 AS BIGINT) AS threshold FROM monthly_target_trips
UNION ALL
SELECT 'unique', 'fact_trips', 'trip_id', CAST(count(*) - count(DISTINCT trip_id) AS BIGINT), CAST(0 AS BIGINT) FROM fact_trips
UNION ALL
SELECT 'unique', 'dim_date', 'date', CAST(count(*) - count(DISTINCT date) AS BIGINT), CAST(0 AS BIGINT) FROM dim_date
UNION ALL
SELECT 'unique', 'dim_city', 'city_id', CAST(count(*) - count(DISTINCT city_id) AS BIGINT), CAST(0 AS BIGINT) FROM dim_city
UNION ALL
SELECT 'count', 'fact_trips', NULL, CAST(count(*) AS BIGINT), CAST(1 AS BIGINT) FROM fact_trips
UNION ALL
SELECT 'count', 'dim_date', NULL, CAST(count(*) AS BIGINT), CAST(1461 AS BIGINT) FROM dim_date
UNION ALL
SELECT 'count', 'dim_city', NULL, CAST(count(*) AS BIGINT), CAST(1 AS BIGINT) FROM dim_city
), judged AS (
    SELECT *, CASE WHEN check_type = 'count' THEN observed >= threshold ELSE observed <= threshold END AS passed FROM checks
)
SELECT * FROM judged
UNION ALL
SELECT 'suite', NULL, NULL, CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT), CAST(0 AS BIGINT), count(*) FILTER (WHERE NOT passed) = 0 FROM judged
