SELECT sales_history.*, city, category
FROM sales_history LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
