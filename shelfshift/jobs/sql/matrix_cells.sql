SELECT 'distance' AS matrix, from_store_id, to_store_id, distance_km AS cell FROM store_distances
UNION ALL
SELECT 'cost', from_store_id, to_store_id, cost_per_unit FROM transport_costs
