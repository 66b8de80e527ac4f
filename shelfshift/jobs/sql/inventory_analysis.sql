WITH items AS (
    SELECT store_id, product_id, coalesce(current_stock, 0) AS current_stock, last_updated,
           coalesce(COLUMNS('^(quantity|revenue)_'), 0), last_sale_date, days_since_last_sale,
           coalesce(nullif(quantity_mean, 0), 0.01) AS avg_daily_sales
    FROM inventory LEFT JOIN {sales_metrics} USING (store_id, product_id)
)
SELECT items.*, current_stock / avg_daily_sales AS days_of_inventory, city, category,
       IF(avg_daily_sales >= (SELECT median(avg_daily_sales) FROM items), 'Fast', 'Slow') AS sales_velocity,
       CASE WHEN days_of_inventory < 7 THEN 'Needed'
            WHEN days_of_inventory > 21 AND current_stock > 0 THEN 'Excess'
            ELSE 'Balanced' END AS inventory_status,
       IF(inventory_status = 'Excess', current_stock - trunc(21 * avg_daily_sales)::BIGINT, 0) AS excess_units,
       IF(inventory_status = 'Needed', trunc(7 * avg_daily_sales - current_stock)::BIGINT, 0) AS needed_units
FROM items LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
