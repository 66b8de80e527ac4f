WITH staged AS (
    SELECT plan_id, stage, cost, coalesce(IF(stage = 'after', stock_after, NULL), current_stock) AS stock,
           stock / avg_daily_sales AS days
    FROM (SELECT DISTINCT plan_id, unnest(['before', 'after']) AS stage FROM draft_transfers)
    LEFT JOIN {inventory_analysis} ON true
    LEFT JOIN {post_transfer_inventory} USING (plan_id, store_id, product_id)
    LEFT JOIN products USING (product_id)
)
SELECT plan_id, stage,
       count(*) FILTER (days > 21 AND stock > 0) AS excess_items,
       count(*) FILTER (days < 7) AS needed_items,
       count(days) - excess_items - needed_items AS balanced_items,
       avg(days) AS avg_days, stddev_samp(days) AS std_days, IF(avg_days > 0, 365 / avg_days, 0) AS turnover,
       coalesce(sum(stock * cost), 0) AS inventory_value,
       coalesce(sum(stock * cost) FILTER (days > 21 AND stock > 0), 0) AS excess_value
FROM staged
GROUP BY plan_id, stage
