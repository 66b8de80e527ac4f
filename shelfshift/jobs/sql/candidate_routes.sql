WITH needs AS (
    SELECT product_id, store_id AS to_store_id, needed_units,
           row_number() OVER (PARTITION BY product_id ORDER BY needed_units DESC, store_id) AS need_rank
    FROM {inventory_analysis} WHERE needed_units > 0
), sources AS (
    SELECT product_id, store_id AS from_store_id, excess_units FROM {inventory_analysis} WHERE excess_units > 0
)
SELECT product_id, from_store_id, to_store_id, distance_km, cost_per_unit,
       least(excess_units, needed_units) AS max_units, need_rank,
       row_number() OVER (
           PARTITION BY product_id, to_store_id ORDER BY distance_km NULLS LAST, excess_units DESC, from_store_id
       ) AS source_rank
FROM needs
JOIN sources USING (product_id)
JOIN transport_costs USING (from_store_id, to_store_id)
LEFT JOIN store_distances USING (from_store_id, to_store_id)
WHERE cost_per_unit > 0
