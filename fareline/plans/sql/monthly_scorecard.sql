-- Each trip id with one version; the last loaded row of each other table's key.
WITH trip AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY trip_id) AS versions
        FROM (SELECT DISTINCT * FROM fact_trips)
    ) WHERE versions = 1 AND trip_id IS NOT NULL
),
trips AS (
    SELECT city_id, strftime(date, '%Y-%m') AS month, count(*) AS n, sum(fare_amount) AS revenue, avg(passenger_rating) AS rating
    FROM trip GROUP BY ALL
),
passengers AS (
    SELECT city_id, month[:7] AS month, new_passengers, repeat_passenger, total_passengers FROM fact_passenger_summary
    WHERE (month IS NULL OR try_cast(month AS DATE) IS NOT NULL)
        AND regexp_full_match(coalesce(new_passengers, '0') || coalesce(repeat_passenger, '0') || coalesce(total_passengers, '0'), '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY city_id, month[:7] ORDER BY load_timestamp DESC, source_file DESC, file_row_num DESC) = 1
),
trip_target AS (
    SELECT city_id, strftime(month, '%Y-%m') AS month, total_target_trips FROM monthly_target_trips
    QUALIFY row_number() OVER (PARTITION BY city_id, strftime(month, '%Y-%m') ORDER BY load_timestamp DESC, source_file DESC, file_row_num DESC) = 1
),
new_target AS (
    SELECT city_id, month[:7] AS month, target_new_passengers FROM monthly_target_new_passengers
    WHERE (month IS NULL OR try_cast(month AS DATE) IS NOT NULL) AND regexp_full_match(coalesce(target_new_passengers, '0'), '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY city_id, month[:7] ORDER BY load_timestamp DESC, source_file DESC, file_row_num DESC) = 1
),
city AS (
    SELECT city_id, city_name FROM dim_city
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY load_timestamp DESC, source_file DESC, file_row_num DESC) = 1
),
rating_target AS (
    SELECT city_id, target_avg_passenger_rating FROM city_target_passenger_rating
    WHERE regexp_full_match(coalesce(target_avg_passenger_rating, '0'), '[0-9]+([.][0-9]+)?')
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY load_timestamp DESC, source_file DESC, file_row_num DESC) = 1
),
keys AS (
    SELECT city_id, month FROM trips UNION SELECT city_id, month FROM passengers
    UNION SELECT city_id, month FROM trip_target UNION SELECT city_id, month FROM new_target
)
SELECT k.city_id, k.month, city_name, coalesce(n, 0) AS total_trips, revenue::BIGINT AS total_revenue, rating AS avg_passenger_rating,
    new_passengers::BIGINT AS new_passengers, repeat_passenger::BIGINT AS repeat_passenger, total_passengers::BIGINT AS total_passengers,
    total_target_trips, target_new_passengers::BIGINT AS target_new_passengers, target_avg_passenger_rating::DOUBLE AS target_avg_passenger_rating
FROM keys k
LEFT JOIN trips USING (city_id, month) LEFT JOIN passengers USING (city_id, month)
LEFT JOIN trip_target USING (city_id, month) LEFT JOIN new_target USING (city_id, month)
LEFT JOIN city USING (city_id) LEFT JOIN rating_target USING (city_id)
WHERE k.city_id IS NOT NULL AND k.month IS NOT NULL
