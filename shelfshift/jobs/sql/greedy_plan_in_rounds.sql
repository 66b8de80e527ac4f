SELECT * FROM {rule_based_plan}
