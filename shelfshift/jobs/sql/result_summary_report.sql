SELECT plan_id, unnest(range(1, 8)) AS line_no, unnest([
    IF(best_by_points, '[BEST] ', '') || 'Plan ' || plan_id || ':',
    'Status: [OK] Completed Successfully',
    'Transfers Generated: ' || transfers,
    format('Total Transport Cost: ${:,.2f}', total_cost),
    format('Total Units to Transfer: {:,}', total_units),
    format('Average Units per Transfer: {:.1f}', total_units / transfers),
    'Inventory Improvement: ' || balanced_gain || ' items'
]) AS line_text
FROM {plan_scores}
