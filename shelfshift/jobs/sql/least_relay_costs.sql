-- Bellman and Ford's method from all stores at once: each step adds a leg to the paths that have just become cheaper.
WITH RECURSIVE legs AS (
    FROM transport_costs WHERE cost_per_unit > 0 AND from_store_id != to_store_id
), cheapest(from_store_id, to_store_id, cost_per_unit) USING KEY (from_store_id, to_store_id) AS (
    FROM legs
    UNION
    SELECT offer.*
    FROM (
        SELECT way.from_store_id, leg.to_store_id, min(way.cost_per_unit + leg.cost_per_unit) AS cost_per_unit
        FROM cheapest way JOIN legs leg ON leg.from_store_id = way.to_store_id
        WHERE way.from_store_id != leg.to_store_id
        GROUP BY ALL
    ) offer
    LEFT JOIN recurring.cheapest known USING (from_store_id, to_store_id)
    WHERE known.cost_per_unit IS NULL OR offer.cost_per_unit < known.cost_per_unit
)
SELECT cheapest.*, legs.cost_per_unit AS direct_cost FROM cheapest LEFT JOIN legs USING (from_store_id, to_store_id)
