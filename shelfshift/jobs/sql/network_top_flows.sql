WITH entries AS (
    SELECT plan_id, unnest(['outgoing', 'incoming', 'total']) AS board, store_id, NULL AS to_store_id,
           unnest([total_units_out, total_units_in, total_units]) AS units, NULL AS number_of_products
    FROM {transfer_nodes}
    UNION ALL
    SELECT plan_id, 'edge', from_store_id, to_store_id, units_transferred, number_of_products FROM {network_export}
)
SELECT plan_id, board,
       row_number() OVER (PARTITION BY plan_id, board ORDER BY units DESC, store_id, to_store_id) AS position,
       store_id, to_store_id, units, number_of_products
FROM entries
QUALIFY position <= IF(board = 'edge', 15, 10)
