SELECT *, excess_units / nullif(needed_units, 0) AS ratio, excess_stores > 0 AND needed_stores > 0 AS is_transferable
FROM (
    SELECT product_id,
           count(*) FILTER (inventory_status = 'Excess') AS excess_stores,
           count(*) FILTER (inventory_status = 'Needed') AS needed_stores,
           sum(greatest(excess_units, 0))::BIGINT AS excess_units,
           sum(greatest(needed_units, 0))::BIGINT AS needed_units
    FROM {inventory_analysis} GROUP BY product_id
)
