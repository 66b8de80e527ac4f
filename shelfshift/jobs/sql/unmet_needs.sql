WITH items AS (
    FROM {inventory_analysis}
), received AS (
    SELECT to_store_id AS store_id, product_id, sum(units)::BIGINT AS units FROM {rule_based_plan} GROUP BY ALL
), sources AS (
    SELECT product_id, store_id AS from_store_id FROM items WHERE excess_units > 0
)
SELECT store_id, product_id, needed_units, coalesce(units, 0) AS received_units,
       needed_units - coalesce(units, 0) AS unmet_units,
       CASE WHEN product_id NOT IN (SELECT product_id FROM sources) THEN 'no_excess'
            WHEN NOT EXISTS (
                FROM sources JOIN transport_costs USING (from_store_id)
                WHERE sources.product_id = items.product_id AND to_store_id = items.store_id AND cost_per_unit > 0
            ) THEN 'no_route'
            ELSE 'exhausted' END AS reason
FROM items LEFT JOIN received USING (store_id, product_id)
WHERE needed_units > coalesce(units, 0)
