SELECT plan_id, store_id, product_id, units_in, units_out, current_stock AS stock_before,
       current_stock + units_in - units_out AS stock_after, stock_after / avg_daily_sales AS days_after,
       inventory_status AS status_before,
       CASE WHEN days_after < 7 THEN 'Needed' WHEN days_after > 21 AND stock_after > 0 THEN 'Excess'
            ELSE 'Balanced' END AS status_after
FROM (
    SELECT plan_id, store_id, product_id,
           sum(IF(sends, 0, units))::BIGINT AS units_in, sum(IF(sends, units, 0))::BIGINT AS units_out
    FROM {transfer_ends} GROUP BY ALL
)
JOIN {inventory_analysis} USING (store_id, product_id)
