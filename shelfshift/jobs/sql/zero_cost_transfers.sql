SELECT transfer_id, plan_id, from_store_id, to_store_id, product_id, units, road.distance_km, cost_per_unit
FROM draft_transfers
LEFT JOIN transport_costs USING (from_store_id, to_store_id)
LEFT JOIN store_distances road USING (from_store_id, to_store_id)
WHERE transport_cost = 0
