SELECT plan_id, sum(units * coalesce(cost_per_unit, 1000 * road.distance_km, 999999)) AS fitness,
       count(cost_per_unit) AS priced_by_cost,
       count(road.distance_km) FILTER (cost_per_unit IS NULL) AS priced_by_distance,
       count(*) - priced_by_cost - priced_by_distance AS penalised
FROM draft_transfers
LEFT JOIN transport_costs USING (from_store_id, to_store_id)
LEFT JOIN store_distances road USING (from_store_id, to_store_id)
GROUP BY plan_id
