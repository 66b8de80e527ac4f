SELECT from_store_id, to_store_id,
       CASE WHEN NOT listed THEN 'absent' WHEN cell IS NULL THEN 'null_cost' ELSE 'non_positive_cost' END AS reason,
       cell AS cost_per_unit, distance_km
FROM {matrix_grid} LEFT JOIN store_distances USING (from_store_id, to_store_id)
WHERE matrix = 'cost' AND from_store_id != to_store_id AND coalesce(cell, 0) <= 0
