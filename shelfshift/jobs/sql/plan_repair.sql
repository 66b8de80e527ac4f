WITH requests AS (
    SELECT [plan_id, draft.product_id] AS lane, transfer_id, plan_id, from_store_id, to_store_id, draft.product_id,
           units AS requested_units, source.excess_units, need.needed_units,
           row_number() OVER (PARTITION BY plan_id, draft.product_id ORDER BY transfer_id) AS step
    FROM draft_transfers draft
    JOIN {inventory_analysis} source ON source.store_id = from_store_id AND source.product_id = draft.product_id
    JOIN {inventory_analysis} need ON need.store_id = to_store_id AND need.product_id = draft.product_id
    WHERE from_store_id != to_store_id
)
SELECT transfer_id, plan_id, from_store_id, to_store_id, product_id, requested_units, units FROM {granted_in_order}
