SELECT plan_id,
       row_number() OVER (PARTITION BY plan_id ORDER BY transport_cost DESC NULLS LAST, transfer_id) AS priority,
       transfer_id, from_store_name AS from_store, to_store_name AS to_store, product_name,
       units, transport_cost, distance_km
FROM {named_transfers}
