SELECT plan_id, store_id, store_name,
       sum(IF(sends, 0, units))::BIGINT AS total_units_in, sum(IF(sends, units, 0))::BIGINT AS total_units_out,
       sum(units)::BIGINT AS total_units,
       count(DISTINCT product_id) FILTER (sends) AS products_sent_count,
       count(DISTINCT product_id) FILTER (NOT sends) AS products_received_count,
       coalesce(string_agg(DISTINCT product_name, ', ' ORDER BY product_name) FILTER (sends), '')
           AS products_sent_list,
       coalesce(string_agg(DISTINCT product_name, ', ' ORDER BY product_name) FILTER (NOT sends), '')
           AS products_received_list
FROM {transfer_ends} LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
GROUP BY ALL
