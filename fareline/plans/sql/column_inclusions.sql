-- Pairs of bronze columns that share values; only load_timestamp columns hold timestamps.
WITH cells AS (
    SELECT 'fact_trips' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM fact_trips) ON COLUMNS(*) INTO NAME c VALUE v)
    UNION ALL
    SELECT 'dim_date' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM dim_date) ON COLUMNS(*) INTO NAME c VALUE v)
    UNION ALL
    SELECT 'dim_city' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM dim_city) ON COLUMNS(*) INTO NAME c VALUE v)
    UNION ALL
    SELECT 'fact_passenger_summary' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM fact_passenger_summary) ON COLUMNS(*) INTO NAME c VALUE v)
    UNION ALL
    SELECT 'dim_repeat_trip_distribution' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM dim_repeat_trip_distribution) ON COLUMNS(*) INTO NAME c VALUE v)
    UNION ALL
    SELECT 'monthly_target_trips' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM monthly_target_trips) ON COLUMNS(*) INTO NAME c VALUE v)
    UNION ALL
    SELECT 'monthly_target_new_passengers' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM monthly_target_new_passengers) ON COLUMNS(*) INTO NAME c VALUE v)
    UNION ALL
    SELECT 'city_target_passenger_rating' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM city_target_passenger_rating) ON COLUMNS(*) INTO NAME c VALUE v)
), vals AS (
    SELECT t, c, c = 'load_timestamp' AS is_time, v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT t, c, count(*) AS distinct_values, sum(n) AS all_rows FROM vals GROUP BY t, c
), pairs AS (
    SELECT a.t, a.c, b.t AS other_table, b.c AS other_column, count(*) AS found_values, sum(a.n) AS matched
    FROM vals a JOIN vals b ON a.is_time = b.is_time AND a.v = b.v AND (a.t, a.c) <> (b.t, b.c)
    GROUP BY ALL
)
SELECT p.t AS table_name, p.c AS column_name, other_table, other_column,
       CAST(distinct_values AS BIGINT) AS distinct_values, CAST(found_values AS BIGINT) AS found_values,
       CAST(all_rows - matched AS BIGINT) AS unmatched_rows, found_values = distinct_values AS included
FROM pairs p JOIN totals USING (t, c)
