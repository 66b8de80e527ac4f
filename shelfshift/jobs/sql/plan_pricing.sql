SELECT transfer_id, plan_id, from_store_id, to_store_id, product_id, units,
       coalesce(road.distance_km, 0) AS distance_km,
       coalesce(units * cost_per_unit, coalesce(road.distance_km, 0) * 1000 * units) AS transport_cost
FROM draft_transfers
LEFT JOIN transport_costs USING (from_store_id, to_store_id)
LEFT JOIN store_distances road USING (from_store_id, to_store_id)
