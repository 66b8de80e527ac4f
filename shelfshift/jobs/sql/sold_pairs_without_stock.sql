SELECT store_id, product_id, count(*) AS sales_rows, max(sale_date) AS last_sale_date,
       product_id NOT IN (SELECT product_id FROM inventory) AS product_unstocked
FROM sales_history ANTI JOIN inventory USING (store_id, product_id)
GROUP BY store_id, product_id
