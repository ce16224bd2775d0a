-- Rows, NULLs and exact distinct values of every bronze column.
SELECT 'fact_trips' AS table_name, 'trip_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(trip_id) AS BIGINT) AS null_count, CAST(count(DISTINCT trip_id) AS BIGINT) AS distinct_count FROM fact_trips
UNION ALL
SELECT 'fact_trips' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(date) AS BIGINT) AS null_count, CAST(count(DISTINCT date) AS BIGINT) AS distinct_count FROM fact_trips
UNION ALL
SELECT 'fact_trips' AS table_name, 'city_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city_id) AS BIGINT) AS null_count, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_count FROM fact_trips
UNION ALL
SELECT 'fact_trips' AS table_name, 'passenger_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(passenger_type) AS BIGINT) AS null_count, CAST(count(DISTINCT passenger_type) AS BIGINT) AS distinct_count FROM fact_trips
UNION ALL
SELECT 'fact_trips' AS table_name, 'distance_travelled_km' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(distance_travelled_km) AS BIGINT) AS null_count, CAST(count(DISTINCT distance_travelled_km) AS BIGINT) AS distinct_count FROM fact_trips
UNION ALL
SELECT 'fact_trips' AS table_name, 'fare_amount' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(fare_amount) AS BIGINT) AS null_count, CAST(count(DISTINCT fare_amount) AS BIGINT) AS distinct_count FROM fact_trips
UNION ALL
SELECT 'fact_trips' AS table_name, 'passenger_rating' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(passenger_rating) AS BIGINT) AS null_count, CAST(count(DISTINCT passenger_rating) AS BIGINT) AS distinct_count FROM fact_trips
UNION ALL
SELECT 'fact_trips' AS table_name, 'driver_rating' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(driver_rating) AS BIGINT) AS null_count, CAST(count(DISTINCT driver_rating) AS BIGINT) AS distinct_count FROM fact_trips
UNION ALL
SELECT 'dim_date' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(date) AS BIGINT) AS null_count, CAST(count(DISTINCT date) AS BIGINT) AS distinct_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'start_of_month' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(start_of_month) AS BIGINT) AS null_count, CAST(count(DISTINCT start_of_month) AS BIGINT) AS distinct_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'month_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(month_name) AS BIGINT) AS null_count, CAST(count(DISTINCT month_name) AS BIGINT) AS distinct_count FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'day_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(day_type) AS BIGINT) AS null_count, CAST(count(DISTINCT day_type) AS BIGINT) AS distinct_count FROM dim_date
UNION ALL
SELECT 'dim_city' AS table_name, 'city_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city_id) AS BIGINT) AS null_count, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_count FROM dim_city
UNION ALL
SELECT 'dim_city' AS table_name, 'city_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city_name) AS BIGINT) AS null_count, CAST(count(DISTINCT city_name) AS BIGINT) AS distinct_count FROM dim_city
UNION ALL
SELECT 'dim_city' AS table_name, 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(source_file) AS BIGINT) AS null_count, CAST(count(DISTINCT source_file) AS BIGINT) AS distinct_count FROM dim_city
UNION ALL
SELECT 'dim_city' AS table_name, 'file_row_num' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(file_row_num) AS BIGINT) AS null_count, CAST(count(DISTINCT file_row_num) AS BIGINT) AS distinct_count FROM dim_city
UNION ALL
SELECT 'dim_city' AS table_name, 'load_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(load_timestamp) AS BIGINT) AS null_count, CAST(count(DISTINCT load_timestamp) AS BIGINT) AS distinct_count FROM dim_city
UNION ALL
SELECT 'fact_passenger_summary' AS table_name, 'month' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(month) AS BIGINT) AS null_count, CAST(count(DISTINCT month) AS BIGINT) AS distinct_count FROM fact_passenger_summary
UNION ALL
SELECT 'fact_passenger_summary' AS table_name, 'city_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city_id) AS BIGINT) AS null_count, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_count FROM fact_passenger_summary
UNION ALL
SELECT 'fact_passenger_summary' AS table_name, 'new_passengers' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(new_passengers) AS BIGINT) AS null_count, CAST(count(DISTINCT new_passengers) AS BIGINT) AS distinct_count FROM fact_passenger_summary
UNION ALL
SELECT 'fact_passenger_summary' AS table_name, 'repeat_passenger' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(repeat_passenger) AS BIGINT) AS null_count, CAST(count(DISTINCT repeat_passenger) AS BIGINT) AS distinct_count FROM fact_passenger_summary
UNION ALL
SELECT 'fact_passenger_summary' AS table_name, 'total_passengers' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(total_passengers) AS BIGINT) AS null_count, CAST(count(DISTINCT total_passengers) AS BIGINT) AS distinct_count FROM fact_passenger_summary
UNION ALL
SELECT 'fact_passenger_summary' AS table_name, 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(source_file) AS BIGINT) AS null_count, CAST(count(DISTINCT source_file) AS BIGINT) AS distinct_count FROM fact_passenger_summary
UNION ALL
SELECT 'fact_passenger_summary' AS table_name, 'file_row_num' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(file_row_num) AS BIGINT) AS null_count, CAST(count(DISTINCT file_row_num) AS BIGINT) AS distinct_count FROM fact_passenger_summary
UNION ALL
SELECT 'fact_passenger_summary' AS table_name, 'load_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(load_timestamp) AS BIGINT) AS null_count, CAST(count(DISTINCT load_timestamp) AS BIGINT) AS distinct_count FROM fact_passenger_summary
UNION ALL
SELECT 'dim_repeat_trip_distribution' AS table_name, 'month' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(month) AS BIGINT) AS null_count, CAST(count(DISTINCT month) AS BIGINT) AS distinct_count FROM dim_repeat_trip_distribution
UNION ALL
SELECT 'dim_repeat_trip_distribution' AS table_name, 'city_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city_id) AS BIGINT) AS null_count, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_count FROM dim_repeat_trip_distribution
UNION ALL
SELECT 'dim_repeat_trip_distribution' AS table_name, 'trip_count' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(trip_count) AS BIGINT) AS null_count, CAST(count(DISTINCT trip_count) AS BIGINT) AS distinct_count FROM dim_repeat_trip_distribution
UNION ALL
SELECT 'dim_repeat_trip_distribution' AS table_name, 'repeat_passenger_count' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(repeat_passenger_count) AS BIGINT) AS null_count, CAST(count(DISTINCT repeat_passenger_count) AS BIGINT) AS distinct_count FROM dim_repeat_trip_distribution
UNION ALL
SELECT 'dim_repeat_trip_distribution' AS table_name, 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(source_file) AS BIGINT) AS null_count, CAST(count(DISTINCT source_file) AS BIGINT) AS distinct_count FROM dim_repeat_trip_distribution
UNION ALL
SELECT 'dim_repeat_trip_distribution' AS table_name, 'file_row_num' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(file_row_num) AS BIGINT) AS null_count, CAST(count(DISTINCT file_row_num) AS BIGINT) AS distinct_count FROM dim_repeat_trip_distribution
UNION ALL
SELECT 'dim_repeat_trip_distribution' AS table_name, 'load_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(load_timestamp) AS BIGINT) AS null_count, CAST(count(DISTINCT load_timestamp) AS BIGINT) AS distinct_count FROM dim_repeat_trip_distribution
UNION ALL
SELECT 'monthly_target_trips' AS table_name, 'month' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(month) AS BIGINT) AS null_count, CAST(count(DISTINCT month) AS BIGINT) AS distinct_count FROM monthly_target_trips
UNION ALL
SELECT 'monthly_target_trips' AS table_name, 'city_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city_id) AS BIGINT) AS null_count, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_count FROM monthly_target_trips
UNION ALL
SELECT 'monthly_target_trips' AS table_name, 'total_target_trips' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(total_target_trips) AS BIGINT) AS null_count, CAST(count(DISTINCT total_target_trips) AS BIGINT) AS distinct_count FROM monthly_target_trips
UNION ALL
SELECT 'monthly_target_trips' AS table_name, 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(source_file) AS BIGINT) AS null_count, CAST(count(DISTINCT source_file) AS BIGINT) AS distinct_count FROM monthly_target_trips
UNION ALL
SELECT 'monthly_target_trips' AS table_name, 'file_row_num' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(file_row_num) AS BIGINT) AS null_count, CAST(count(DISTINCT file_row_num) AS BIGINT) AS distinct_count FROM monthly_target_trips
UNION ALL
SELECT 'monthly_target_trips' AS table_name, 'load_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(load_timestamp) AS BIGINT) AS null_count, CAST(count(DISTINCT load_timestamp) AS BIGINT) AS distinct_count FROM monthly_target_trips
UNION ALL
SELECT 'monthly_target_new_passengers' AS table_name, 'month' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(month) AS BIGINT) AS null_count, CAST(count(DISTINCT month) AS BIGINT) AS distinct_count FROM monthly_target_new_passengers
UNION ALL
SELECT 'monthly_target_new_passengers' AS table_name, 'city_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city_id) AS BIGINT) AS null_count, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_count FROM monthly_target_new_passengers
UNION ALL
SELECT 'monthly_target_new_passengers' AS table_name, 'target_new_passengers' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(target_new_passengers) AS BIGINT) AS null_count, CAST(count(DISTINCT target_new_passengers) AS BIGINT) AS distinct_count FROM monthly_target_new_passengers
UNION ALL
SELECT 'monthly_target_new_passengers' AS table_name, 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(source_file) AS BIGINT) AS null_count, CAST(count(DISTINCT source_file) AS BIGINT) AS distinct_count FROM monthly_target_new_passengers
UNION ALL
SELECT 'monthly_target_new_passengers' AS table_name, 'file_row_num' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(file_row_num) AS BIGINT) AS null_count, CAST(count(DISTINCT file_row_num) AS BIGINT) AS distinct_count FROM monthly_target_new_passengers
UNION ALL
SELECT 'monthly_target_new_passengers' AS table_name, 'load_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(load_timestamp) AS BIGINT) AS null_count, CAST(count(DISTINCT load_timestamp) AS BIGINT) AS distinct_count FROM monthly_target_new_passengers
UNION ALL
SELECT 'city_target_passenger_rating' AS table_name, 'city_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city_id) AS BIGINT) AS null_count, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_count FROM city_target_passenger_rating
UNION ALL
SELECT 'city_target_passenger_rating' AS table_name, 'target_avg_passenger_rating' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(target_avg_passenger_rating) AS BIGINT) AS null_count, CAST(count(DISTINCT target_avg_passenger_rating) AS BIGINT) AS distinct_count FROM city_target_passenger_rating
UNION ALL
SELECT 'city_target_passenger_rating' AS table_name, 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(source_file) AS BIGINT) AS null_count, CAST(count(DISTINCT source_file) AS BIGINT) AS distinct_count FROM city_target_passenger_rating
UNION ALL
SELECT 'city_target_passenger_rating' AS table_name, 'file_row_num' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(file_row_num) AS BIGINT) AS null_count, CAST(count(DISTINCT file_row_num) AS BIGINT) AS distinct_count FROM city_target_passenger_rating
UNION ALL
SELECT 'city_target_passenger_rating' AS table_name, 'load_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(load_timestamp) AS BIGINT) AS null_count, CAST(count(DISTINCT load_timestamp) AS BIGINT) AS distinct_count FROM city_target_passenger_rating
