FROM {named_transfers} WHERE plan_id = (SELECT plan_id FROM {plan_scores} WHERE best_by_points)
