WITH classified AS (
    SELECT min_days::BIGINT AS min_days, max_days::BIGINT AS max_days, current_stock, avg_daily_sales,
           CASE WHEN days_of_inventory < min_days THEN 'Needed'
                WHEN days_of_inventory > max_days AND current_stock > 0 THEN 'Excess'
                WHEN store_id IS NOT NULL THEN 'Balanced' END AS status
    FROM (SELECT min_days, unnest([14, 21, 30]) AS max_days FROM (SELECT unnest([3, 7, 10]) AS min_days))
    LEFT JOIN {inventory_analysis} ON true
)
SELECT min_days, max_days,
       count(*) FILTER (status = 'Excess') AS excess_items,
       count(*) FILTER (status = 'Needed') AS needed_items,
       count(*) FILTER (status = 'Balanced') AS balanced_items,
       sum(IF(status = 'Excess', current_stock - trunc(max_days * avg_daily_sales)::BIGINT, 0))::BIGINT AS excess_units,
       sum(IF(status = 'Needed', trunc(min_days * avg_daily_sales - current_stock)::BIGINT, 0))::BIGINT AS needed_units
FROM classified
GROUP BY ALL
