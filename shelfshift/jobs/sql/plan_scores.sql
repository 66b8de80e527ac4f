WITH gains AS (
    SELECT plan_id, sum((status_after = 'Balanced')::INT - (status_before = 'Balanced')::INT)::BIGINT AS gain
    FROM {post_transfer_inventory} GROUP BY plan_id
), scores AS (
    SELECT plan_id, transfers, total_units, total_cost, coalesce(gain, 0) AS balanced_gain,
           10 + IF(total_units > 0, greatest(0, 100 - total_cost / total_units / 10000), 0)
               + 2 * balanced_gain + least(total_units / transfers / 10, 20) AS points_score,
           1 / nullif(1 + total_cost / 1000, 0) + balanced_gain / 100 + 1 / (1 + transfers / 10) AS composite_score
    FROM {plan_comparison} LEFT JOIN gains USING (plan_id)
)
SELECT *, row_number() OVER (ORDER BY points_score DESC, plan_id) = 1 AS best_by_points,
       row_number() OVER (ORDER BY composite_score DESC NULLS LAST, plan_id) = 1 AS best_by_composite
FROM scores
