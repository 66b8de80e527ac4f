SELECT (SELECT count(*) FROM stores) AS total_stores, (SELECT count(*) FROM products) AS total_products,
       excess_items, needed_items, balanced_items, excess_pct AS excess_percentage,
       CASE WHEN total_items = 0 THEN NULL
            WHEN (excess_items + needed_items) / total_items > 0.4 THEN 'HIGH'
            WHEN (excess_items + needed_items) / total_items > 0.2 THEN 'MEDIUM'
            ELSE 'LOW' END AS imbalance_severity,
       plan_id AS recommended_plan_id, transfers AS recommended_transfers, total_cost AS estimated_cost,
       balanced_gain AS inventory_improvement
FROM {imbalance_summary} LEFT JOIN {plan_scores} ON best_by_composite
