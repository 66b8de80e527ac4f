SELECT matrix, from_store_id, list(to_store_id ORDER BY to_store_id) AS to_store_ids,
       list(cell ORDER BY to_store_id) AS cells
FROM {matrix_grid}
GROUP BY ALL
