SELECT matrix, from_store_id, to_store_id, cell, coalesce(listed, false) AS listed
FROM (SELECT matrix, store_id AS from_store_id FROM {matrix_labels})
JOIN (SELECT matrix, store_id AS to_store_id FROM {matrix_labels}) USING (matrix)
LEFT JOIN (SELECT *, true AS listed FROM {matrix_cells}) USING (matrix, from_store_id, to_store_id)
