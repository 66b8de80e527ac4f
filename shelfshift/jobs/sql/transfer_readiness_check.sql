SELECT count(*) AS stocked_products, count(*) FILTER (is_transferable) AS transferable_products,
       100 * transferable_products / nullif(stocked_products, 0) AS transferable_pct,
       transferable_products < 10 AS too_few
FROM {product_imbalance}
