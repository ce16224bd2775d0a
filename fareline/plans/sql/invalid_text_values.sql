-- Text values the marts convert that are not a first-of-month date, a count or a number.
WITH vals AS (
    SELECT 'fact_passenger_summary' AS table_name, source_file, file_row_num, 'month' AS column_name, month AS value, 'date' AS kind FROM fact_passenger_summary
    UNION ALL SELECT 'fact_passenger_summary', source_file, file_row_num, 'new_passengers', new_passengers, 'count' FROM fact_passenger_summary
    UNION ALL SELECT 'fact_passenger_summary', source_file, file_row_num, 'repeat_passenger', repeat_passenger, 'count' FROM fact_passenger_summary
    UNION ALL SELECT 'fact_passenger_summary', source_file, file_row_num, 'total_passengers', total_passengers, 'count' FROM fact_passenger_summary
    UNION ALL SELECT 'dim_repeat_trip_distribution', source_file, file_row_num, 'month', month, 'date' FROM dim_repeat_trip_distribution
    UNION ALL SELECT 'dim_repeat_trip_distribution', source_file, file_row_num, 'repeat_passenger_count', repeat_passenger_count, 'count' FROM dim_repeat_trip_distribution
    UNION ALL SELECT 'monthly_target_new_passengers', source_file, file_row_num, 'month', month, 'date' FROM monthly_target_new_passengers
    UNION ALL SELECT 'monthly_target_new_passengers', source_file, file_row_num, 'target_new_passengers', target_new_passengers, 'count' FROM monthly_target_new_passengers
    UNION ALL SELECT 'city_target_passenger_rating', source_file, file_row_num, 'target_avg_passenger_rating', target_avg_passenger_rating, 'number' FROM city_target_passenger_rating
), judged AS (
    SELECT *, CASE kind
        WHEN 'date' THEN CASE
            WHEN NOT regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(value, '%Y-%m-%d') IS NULL THEN 'not_a_date'
            WHEN substr(value, 9, 2) <> '01' THEN 'not_first_day' END
        WHEN 'count' THEN CASE WHEN NOT regexp_matches(value, '^[0-9]+$') THEN 'not_a_count' END
        ELSE CASE WHEN NOT regexp_matches(value, '^[0-9]+(\.[0-9]+)?$') THEN 'not_a_number' END
    END AS issue
    FROM vals
    WHERE value IS NOT NULL
)
SELECT table_name, source_file, file_row_num, column_name, value, issue FROM judged WHERE issue IS NOT NULL
