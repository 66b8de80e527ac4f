SELECT 'from' AS side, store_id, count(*) AS item_count, sum(greatest(excess_units, 0))::BIGINT AS stranded_units
FROM {inventory_analysis}
WHERE inventory_status = 'Excess' AND store_id NOT IN (SELECT from_store_id FROM transport_costs)
GROUP BY store_id
UNION ALL
SELECT 'to', store_id, count(*), sum(greatest(needed_units, 0))::BIGINT
FROM {inventory_analysis}
WHERE inventory_status = 'Needed' AND store_id NOT IN (SELECT to_store_id FROM transport_costs)
GROUP BY store_id
