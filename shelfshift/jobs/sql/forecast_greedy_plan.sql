WITH forecast AS (
    FROM {forecast_gaps}
), choice AS (
    SELECT IF(max(needed_units) > 0 AND max(excess_units) > 0, 'forecast', 'analysis') AS demand_source FROM forecast
), gaps AS (
    SELECT store_id, product_id, excess_units, needed_units FROM forecast WHERE (FROM choice) = 'forecast'
    UNION ALL
    SELECT store_id, product_id, excess_units, needed_units FROM {inventory_analysis} WHERE (FROM choice) = 'analysis'
), requests AS (
    SELECT product_id AS lane, product_id, from_store_id, to_store_id, distance_km, cost_per_unit,
           source.excess_units, need.needed_units, need.needed_units AS requested_units,
           row_number() OVER (PARTITION BY product_id ORDER BY need.needed_units DESC, to_store_id,
               distance_km NULLS LAST, source.excess_units DESC, from_store_id) AS step
    FROM gaps source
    JOIN gaps need USING (product_id)
    JOIN (FROM transport_costs LEFT JOIN store_distances USING (from_store_id, to_store_id))
        ON from_store_id = source.store_id AND to_store_id = need.store_id
    WHERE source.excess_units > 0 AND need.needed_units > 0 AND cost_per_unit > 0
)
SELECT from_store_id, to_store_id, product_id, units, coalesce(distance_km, 0) AS distance_km,
       units * cost_per_unit AS transport_cost, (FROM choice) AS demand_source
FROM {granted_in_order}
