WITH ends AS (
    SELECT unnest([from_store_id, to_store_id]) AS store_id, unnest([true, false]) AS sends, * FROM {rule_based_plan}
), nodes AS (
    SELECT store_id, store_name,
           sum(IF(sends, 0, units))::BIGINT AS total_units_in, sum(IF(sends, units, 0))::BIGINT AS total_units_out,
           ['outflow', 'balanced', 'inflow'][sign(total_units_in - total_units_out) + 2] AS flow_class,
           count(DISTINCT from_store_id) FILTER (NOT sends) AS in_degree,
           count(DISTINCT to_store_id) FILTER (sends) AS out_degree,
           (in_degree + out_degree) / (count(*) OVER () - 1) AS centrality
    FROM ends LEFT JOIN stores USING (store_id)
    GROUP BY store_id, store_name
)
SELECT *, row_number() OVER (ORDER BY centrality DESC, store_id) <= 10 AS is_hub FROM nodes
