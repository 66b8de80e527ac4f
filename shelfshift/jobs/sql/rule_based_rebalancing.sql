SELECT plan.*, source.store_name AS from_store, target.store_name AS to_store, product_name AS product
FROM {rule_based_plan} plan
LEFT JOIN stores source ON source.store_id = from_store_id
LEFT JOIN stores target ON target.store_id = to_store_id
LEFT JOIN products USING (product_id)
