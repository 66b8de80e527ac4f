WITH plan AS (
    FROM {rule_based_plan}
), staged AS (
    SELECT stage, cost, item.current_stock + IF(stage = 'after', net_units, 0) AS stock, stock / avg_daily_sales AS days
    FROM (SELECT unnest(['before', 'after']) AS stage)
    LEFT JOIN {inventory_analysis} item ON true
    LEFT JOIN {book_plan_into_inventory} USING (store_id, product_id)
    LEFT JOIN products USING (product_id)
)
SELECT stage,
       count(*) FILTER (days > 21 AND stock > 0) AS excess_items,
       count(*) FILTER (days < 7) AS needed_items,
       count(days) - excess_items - needed_items AS balanced_items,
       avg(days) AS avg_days, stddev_samp(days) AS std_days, IF(avg_days > 0, 365 / avg_days, 0) AS turnover,
       coalesce(sum(stock * cost), 0) AS inventory_value,
       coalesce(sum(stock * cost) FILTER (days > 21 AND stock > 0), 0) AS excess_value,
       (SELECT count(*) FROM plan WHERE stage = 'after') AS transfers,
       coalesce((SELECT sum(units) FROM plan WHERE stage = 'after'), 0)::BIGINT AS total_units,
       coalesce((SELECT sum(transport_cost) FROM plan WHERE stage = 'after'), 0) AS total_cost
FROM staged
GROUP BY stage
