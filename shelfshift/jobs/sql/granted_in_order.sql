-- Walks the enclosing statement's `requests` by `lane` and `step`. Each gets as many `units` as
-- earlier ones have left of its source's excess and its destination's need.
WITH RECURSIVE walk AS (
    SELECT DISTINCT lane, 0::BIGINT AS step, 0::BIGINT AS units,
           []::STRUCT(source BIGINT, target BIGINT, units BIGINT)[] AS moves
    FROM requests
    UNION ALL
    SELECT lane, step, granted,
           IF(granted > 0, list_append(moves, (from_store_id, to_store_id, granted)), moves)
    FROM (
        SELECT r.*, walk.moves, least(
            r.requested_units,
            r.excess_units - coalesce(list_sum([m.units FOR m IN moves IF m.source = r.from_store_id]), 0),
            r.needed_units - coalesce(list_sum([m.units FOR m IN moves IF m.target = r.to_store_id]), 0)
        )::BIGINT AS granted
        FROM walk JOIN requests r ON r.lane = walk.lane AND r.step = walk.step + 1
    )
)
SELECT requests.*, units FROM requests JOIN walk USING (lane, step) WHERE units > 0
