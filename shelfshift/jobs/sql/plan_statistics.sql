SELECT plan_id, count(DISTINCT product_id) AS unique_products, count(DISTINCT from_store_id) AS source_stores,
       count(DISTINCT to_store_id) AS destination_stores,
       min(units) AS min_units, max(units) AS max_units, avg(units) AS avg_units,
       min(transport_cost) AS min_cost, max(transport_cost) AS max_cost, avg(transport_cost) AS avg_cost,
       quantile_cont(transport_cost, 0.25) AS cost_q1, quantile_cont(transport_cost, 0.5) AS cost_median,
       quantile_cont(transport_cost, 0.75) AS cost_q3, avg(distance_km) AS avg_distance_km
FROM draft_transfers
GROUP BY plan_id
