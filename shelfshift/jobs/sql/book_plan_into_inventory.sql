WITH net AS (
    SELECT store_id, product_id, sum(units)::BIGINT AS units
    FROM (
        SELECT unnest([from_store_id, to_store_id]) AS store_id, product_id, unnest([-units, units]) AS units
        FROM {rule_based_plan}
    )
    GROUP BY ALL
)
SELECT store_id, product_id, IF(units IS NULL, current_stock, coalesce(current_stock, 0) + units) AS current_stock,
       last_updated, coalesce(units, 0) AS net_units
FROM inventory LEFT JOIN net USING (store_id, product_id)
