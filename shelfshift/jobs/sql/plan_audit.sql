SELECT plan_id, count(*) AS transfers,
       count(*) FILTER (transport_cost = 0) AS zero_cost_transfers,
       count(*) FILTER (transport_cost IS NULL) AS unpriced_transfers,
       count(*) FILTER (from_store_id = to_store_id) AS self_transfers,
       count(*) FILTER (units <= 0) AS non_positive_transfers,
       sum(IF(target.store_id IS NULL, units, 0))::BIGINT AS lost_units,
       sum(IF(source.store_id IS NULL, units, 0))::BIGINT AS unsourced_units
FROM draft_transfers draft
LEFT JOIN inventory source ON source.store_id = from_store_id AND source.product_id = draft.product_id
LEFT JOIN inventory target ON target.store_id = to_store_id AND target.product_id = draft.product_id
GROUP BY plan_id
