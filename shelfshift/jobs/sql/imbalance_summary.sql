WITH totals AS (
    SELECT count(*) AS total_items,
           count(*) FILTER (inventory_status = 'Excess') AS excess_items,
           count(*) FILTER (inventory_status = 'Needed') AS needed_items,
           count(*) FILTER (inventory_status = 'Balanced') AS balanced_items,
           100 * excess_items / nullif(total_items, 0) AS excess_pct,
           100 * needed_items / nullif(total_items, 0) AS needed_pct,
           100 * balanced_items / nullif(total_items, 0) AS balanced_pct,
           coalesce(sum(excess_units), 0)::BIGINT AS excess_units,
           coalesce(sum(needed_units), 0)::BIGINT AS needed_units
    FROM {inventory_analysis}
)
SELECT *, IF(needed_units > 0, excess_units / needed_units, 0) AS excess_to_needed_ratio FROM totals
