SELECT store_id, product_id, sale_date AS ds, coalesce(quantity, 0) AS quantity
FROM sales_history
WHERE sale_date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY store_id, product_id) >= 10
