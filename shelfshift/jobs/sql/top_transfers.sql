SELECT plan_id, 'units' AS ranked_by,
       row_number() OVER (PARTITION BY plan_id ORDER BY units DESC, transfer_id) AS position,
       transfer_id, from_store_id, to_store_id, product_id, units, transport_cost
FROM draft_transfers QUALIFY position <= 10
UNION ALL
SELECT plan_id, 'cost', row_number() OVER (PARTITION BY plan_id ORDER BY transport_cost DESC, transfer_id) AS position,
       transfer_id, from_store_id, to_store_id, product_id, units, transport_cost
FROM draft_transfers WHERE transport_cost IS NOT NULL QUALIFY position <= 5
