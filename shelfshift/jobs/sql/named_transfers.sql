SELECT source.store_name AS from_store_name, target.store_name AS to_store_name, product_name, units,
       transport_cost, distance_km, from_store_id, to_store_id, product_id, plan_id, transfer_id
FROM draft_transfers
LEFT JOIN stores source ON source.store_id = from_store_id
LEFT JOIN stores target ON target.store_id = to_store_id
LEFT JOIN products USING (product_id)
