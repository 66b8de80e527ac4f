SELECT dimension, label,
       count(*) FILTER (inventory_status = 'Excess') AS excess_items,
       count(*) FILTER (inventory_status = 'Needed') AS needed_items,
       count(*) FILTER (inventory_status = 'Balanced') AS balanced_items
FROM (
    SELECT 'category' AS dimension, category AS label, inventory_status FROM {inventory_analysis}
    UNION ALL SELECT 'city', city, inventory_status FROM {inventory_analysis}
)
WHERE label IS NOT NULL
GROUP BY ALL
