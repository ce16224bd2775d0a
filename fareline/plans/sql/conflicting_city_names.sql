-- City ids carrying more than one distinct name, names in code-point order.
SELECT city_id, CAST(count(*) AS BIGINT) AS row_count,
       list_sort(list(DISTINCT city_name) FILTER (WHERE city_name IS NOT NULL)) AS names
FROM dim_city
WHERE city_id IS NOT NULL
GROUP BY city_id
HAVING count(DISTINCT city_name) > 1
