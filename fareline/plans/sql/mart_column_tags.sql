-- The numeric PII tags each stored mart carries.
SELECT * FROM (VALUES ('executive_mart', 'total_revenue', 'PII_INFO', 'NUMERIC_INFO'),
       ('executive_mart', 'total_distance_km', 'PII_INFO', 'NUMERIC_INFO'),
       ('executive_mart', 'revenue_new', 'PII_INFO', 'NUMERIC_INFO'),
       ('executive_mart', 'revenue_repeated', 'PII_INFO', 'NUMERIC_INFO'),
       ('executive_mart', 'revenue_weekday', 'PII_INFO', 'NUMERIC_INFO'),
       ('executive_mart', 'revenue_weekend', 'PII_INFO', 'NUMERIC_INFO'),
       ('executive_mart', 'avg_fare_per_km_new', 'PII_INFO', 'NUMERIC_INFO'),
       ('executive_mart', 'avg_fare_per_km_repeat', 'PII_INFO', 'NUMERIC_INFO'),
       ('city_mart', 'total_revenue', 'PII_INFO', 'NUMERIC_INFO'),
       ('city_mart', 'revenue_new', 'PII_INFO', 'NUMERIC_INFO'),
       ('city_mart', 'revenue_repeated', 'PII_INFO', 'NUMERIC_INFO'),
       ('city_mart', 'revenue_weekday', 'PII_INFO', 'NUMERIC_INFO'),
       ('city_mart', 'revenue_weekend', 'PII_INFO', 'NUMERIC_INFO'),
       ('city_mart', 'avg_fare_per_km_new', 'PII_INFO', 'NUMERIC_INFO'),
       ('city_mart', 'avg_fare_per_km_repeat', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart', 'total_passengers', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart', 'avg_passenger_rating', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart', 'avg_driver_rating', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart', 'target_avg_passenger_rating', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart', 'target_new_passengers', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart', 'new_pax_target_delta', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart', 'new_pax_target_attainment', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart_corrected', 'total_passengers', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart_corrected', 'avg_passenger_rating', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart_corrected', 'avg_driver_rating', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart_corrected', 'target_avg_passenger_rating', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart_corrected', 'target_new_passengers', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart_corrected', 'new_pax_target_delta', 'PII_INFO', 'NUMERIC_INFO'),
       ('passenger_mart_corrected', 'new_pax_target_attainment', 'PII_INFO', 'NUMERIC_INFO')) AS t(mart, column_name, tag_name, tag_value)
