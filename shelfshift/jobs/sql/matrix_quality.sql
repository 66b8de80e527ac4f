SELECT matrix, count(DISTINCT from_store_id) AS source_stores, count(DISTINCT to_store_id) AS destination_stores,
       source_stores * destination_stores - count(from_store_id) AS absent_cells,
       count(from_store_id) FILTER (cell IS NULL) AS null_cells,
       count(*) FILTER (cell IS NULL AND from_store_id = to_store_id) AS diagonal_null_cells,
       null_cells = diagonal_null_cells AS nulls_only_on_diagonal, count(cell) AS valid_cells,
       min(cell) AS min_value, median(cell) AS median_value, avg(cell) AS mean_value, max(cell) AS max_value
FROM (SELECT unnest(['distance', 'cost']) AS matrix) LEFT JOIN {matrix_cells} USING (matrix)
GROUP BY matrix
