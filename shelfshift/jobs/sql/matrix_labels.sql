SELECT DISTINCT matrix, unnest([from_store_id, to_store_id]) AS store_id FROM {matrix_cells}
