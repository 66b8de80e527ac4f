SELECT *, bool_and(present) OVER (PARTITION BY upload_id) AS upload_complete
FROM (
    SELECT upload_id, file_name, count(line_no) > 0 AS present, count(line_no) AS line_count,
           coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS size_bytes
    FROM (
        SELECT DISTINCT upload_id, unnest([
            'sales_data.csv', 'inventory_data.csv', 'stores.csv', 'products.csv',
            'distance_matrix.csv', 'transport_cost_matrix.csv'
        ]) AS file_name
        FROM upload_lines
    )
    LEFT JOIN upload_lines USING (upload_id, file_name)
    GROUP BY ALL
)
