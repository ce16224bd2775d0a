-- Trips the star join drops: no calendar row for the date or no city row for the city.
SELECT ft.trip_id, ft.date, ft.city_id, ft.passenger_type, ft.distance_travelled_km,
       ft.fare_amount, ft.passenger_rating, ft.driver_rating,
       dd.date IS NULL AS missing_date, dc.city_id IS NULL AS missing_city
FROM fact_trips ft
LEFT JOIN (SELECT DISTINCT date FROM dim_date) dd ON ft.date = dd.date
LEFT JOIN (SELECT DISTINCT city_id FROM dim_city) dc ON ft.city_id = dc.city_id
WHERE dd.date IS NULL OR dc.city_id IS NULL
