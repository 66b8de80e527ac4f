SELECT *, IF(row_number() OVER hubs <= 10, row_number() OVER hubs, NULL) AS hub_rank
FROM (
    SELECT plan_id, store_id, count(DISTINCT from_store_id) FILTER (NOT sends) AS in_degree,
           count(DISTINCT to_store_id) FILTER (sends) AS out_degree,
           coalesce((in_degree + out_degree) / nullif(count(*) OVER (PARTITION BY plan_id) - 1, 0), 1) AS centrality
    FROM {transfer_ends} GROUP BY plan_id, store_id
)
WINDOW hubs AS (PARTITION BY plan_id ORDER BY centrality DESC, store_id)
