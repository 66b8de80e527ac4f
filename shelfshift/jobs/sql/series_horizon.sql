SELECT store_id, product_id, last_day + unnest(range(1, 15))::INT AS ds
FROM (SELECT store_id, product_id, max(ds) AS last_day FROM {series_observations} GROUP BY ALL)
