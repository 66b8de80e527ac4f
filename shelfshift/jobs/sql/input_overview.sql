SELECT 'sales_history' AS table_name, count(*) AS row_count, count(DISTINCT store_id) AS store_count,
       count(DISTINCT product_id) AS product_count, min(sale_date) AS first_date, max(sale_date) AS last_date,
       coalesce(sum(quantity), 0)::BIGINT AS total_units, coalesce(sum(revenue), 0) AS total_revenue
FROM sales_history
UNION ALL
SELECT 'inventory', count(*), count(DISTINCT store_id), count(DISTINCT product_id),
       min(last_updated), max(last_updated), coalesce(sum(current_stock), 0)::BIGINT, NULL
FROM inventory
UNION ALL
SELECT 'stores', count(*), count(DISTINCT store_id), NULL, NULL, NULL, NULL, NULL FROM stores
UNION ALL
SELECT 'products', count(*), NULL, count(DISTINCT product_id), NULL, NULL, NULL, NULL FROM products
UNION ALL
SELECT 'store_distances', count(*), (SELECT count(*) FROM {matrix_labels} WHERE matrix = 'distance'),
       NULL, NULL, NULL, NULL, NULL
FROM store_distances
UNION ALL
SELECT 'transport_costs', count(*), (SELECT count(*) FROM {matrix_labels} WHERE matrix = 'cost'),
       NULL, NULL, NULL, NULL, NULL
FROM transport_costs
