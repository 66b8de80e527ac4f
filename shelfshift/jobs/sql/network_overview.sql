SELECT plan_id, list_unique(list(from_store_id) || list(to_store_id))::BIGINT AS node_count, count(*) AS edge_count,
       IF(node_count = 1, 0, edge_count / (node_count * (node_count - 1))) AS density,
       2 * edge_count / node_count AS avg_degree, sum(units_transferred) / edge_count AS avg_units_per_edge
FROM {network_export}
GROUP BY plan_id
