-- Silver trips equal bronze trips, repeated rows kept.
SELECT trip_id, date, city_id, passenger_type, distance_travelled_km, fare_amount, passenger_rating, driver_rating
FROM fact_trips
