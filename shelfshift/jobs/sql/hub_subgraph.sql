WITH hubs AS (
    SELECT (plan_id, store_id) FROM {store_centrality} WHERE hub_rank IS NOT NULL
), marked AS (
    SELECT plan_id, from_store_id, to_store_id, (plan_id, from_store_id) IN (FROM hubs) AS from_is_hub,
           (plan_id, to_store_id) IN (FROM hubs) AS to_is_hub, units_transferred
    FROM {network_export}
)
SELECT *, coalesce(0.5 + 4 * (units_transferred - min(units_transferred) OVER plan)
           / nullif(max(units_transferred) OVER plan - min(units_transferred) OVER plan, 0), 2) AS edge_width
FROM marked
WHERE from_is_hub OR to_is_hub
WINDOW plan AS (PARTITION BY plan_id)
