SELECT plan_id, from_store_id, to_store_id, sum(units)::BIGINT AS units_transferred,
       count(DISTINCT product_id) AS number_of_products,
       coalesce(string_agg(DISTINCT product_name, ', ' ORDER BY product_name), '') AS product_list,
       sum(coalesce(transport_cost, 0)) AS total_transport_cost, avg(distance_km) AS avg_distance_km,
       sum(units)::BIGINT AS weight
FROM draft_transfers LEFT JOIN products USING (product_id)
GROUP BY ALL
