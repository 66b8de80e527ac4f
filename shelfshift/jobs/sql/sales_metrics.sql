SELECT store_id, product_id,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
       coalesce(sum(quantity)::DOUBLE / count(quantity), 0) AS quantity_mean,
       coalesce(stddev_samp(quantity), 0) AS quantity_std,
       count(quantity) AS quantity_count,
       coalesce(sum(revenue), 0) AS revenue_sum,
       coalesce(avg(revenue), 0) AS revenue_mean,
       IF(quantity_mean = 0, 0, quantity_std / quantity_mean) AS quantity_cv,
       max(sale_date) AS last_sale_date,
       (SELECT max(sale_date) FROM sales_history) - max(sale_date) AS days_since_last_sale
FROM sales_history
GROUP BY store_id, product_id
