SELECT *, row_number() OVER (ORDER BY total_cost, plan_id) = 1 AS is_cheapest
FROM (
    SELECT plan_id, count(*) AS transfers, sum(units)::BIGINT AS total_units,
           sum(coalesce(transport_cost, 0)) AS total_cost,
           IF(total_units > 0, total_cost / total_units, 0) AS avg_cost_per_unit,
           count(DISTINCT product_id) AS products_involved,
           list_unique(list(from_store_id) || list(to_store_id))::BIGINT AS stores_involved
    FROM draft_transfers GROUP BY plan_id
)
