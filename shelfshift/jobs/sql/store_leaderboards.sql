WITH entries AS (
    SELECT 'sales' AS board, store_id, quantity AS units FROM sales_history
    UNION ALL SELECT 'stock', store_id, current_stock FROM inventory
    UNION ALL SELECT 'excess', store_id, excess_units FROM {inventory_analysis} WHERE inventory_status = 'Excess'
    UNION ALL SELECT 'needed', store_id, needed_units FROM {inventory_analysis} WHERE inventory_status = 'Needed'
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY units DESC, store_id) AS position, store_id, units
FROM (SELECT board, store_id, sum(coalesce(units, 0))::BIGINT AS units FROM entries GROUP BY ALL)
QUALIFY position <= 10
