-- City rows read by a non-exempt role with city_name tagged as text PII.
SELECT city_id, '**MASKED**' AS city_name, source_file, file_row_num, load_timestamp FROM dim_city
