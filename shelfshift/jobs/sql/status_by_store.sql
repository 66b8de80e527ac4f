WITH counts AS (
    SELECT store_id,
           count(*) FILTER (inventory_status = 'Excess') AS excess_items,
           count(*) FILTER (inventory_status = 'Needed') AS needed_items,
           count(*) FILTER (inventory_status = 'Balanced') AS balanced_items,
           excess_items + needed_items AS attention_items
    FROM {inventory_analysis} GROUP BY store_id
)
SELECT *, IF(attention_items > 0 AND row_number() OVER worst <= 10, row_number() OVER worst, NULL) AS attention_rank
FROM counts
WINDOW worst AS (ORDER BY attention_items DESC, store_id)
