WITH totals AS (
    SELECT store_id, product_id, count(*) FILTER (is_new) AS new_rows,
           (sum(quantity) FILTER (NOT is_new))::DOUBLE / count(quantity) FILTER (NOT is_new) AS earlier_mean
    FROM (SELECT *, coalesce(sale_date > max(sale_date) OVER () - 7, false) AS is_new FROM sales_history)
    GROUP BY ALL
)
SELECT store_id, product_id, current_stock, coalesce(new_rows, 0) AS new_rows,
       coalesce(nullif(earlier_mean, 0), 0.01) AS previous_avg, avg_daily_sales,
       CASE WHEN current_stock / previous_avg < 7 THEN 'Needed'
            WHEN current_stock / previous_avg > 21 AND current_stock > 0 THEN 'Excess'
            ELSE 'Balanced' END AS previous_status,
       inventory_status, previous_status != inventory_status AS status_changed
FROM {inventory_analysis} LEFT JOIN totals USING (store_id, product_id)
