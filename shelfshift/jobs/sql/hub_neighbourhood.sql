WITH nodes AS (
    SELECT plan_id, store_id, hub_rank IS NOT NULL AS is_hub FROM {store_centrality}
), links AS (
    SELECT plan_id, store_id, IF(sends, to_store_id, from_store_id) AS partner_id, units FROM {transfer_ends}
)
SELECT plan_id, store_id, is_hub, count(DISTINCT partner_id) AS linked_hubs,
       coalesce(sum(units), 0)::BIGINT AS units_with_hubs
FROM nodes LEFT JOIN (
    FROM links
    WHERE partner_id != store_id AND (plan_id, partner_id) IN (SELECT (plan_id, store_id) FROM nodes WHERE is_hub)
) USING (plan_id, store_id)
GROUP BY ALL
HAVING is_hub OR linked_hubs > 0
