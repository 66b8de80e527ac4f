WITH restated AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, city, category, quantity, price, products.cost,
           CASE WHEN month(sale_date) IN (12, 1) AND category = 'Electronics' THEN 1.5
                WHEN month(sale_date) IN (12, 1) AND category = 'Home Goods' THEN 1.3
                WHEN month(sale_date) IN (6, 7, 8) AND category = 'Clothing' THEN 1.2
                WHEN month(sale_date) IN (6, 7, 8) AND category = 'Beauty' THEN 1.3
                ELSE 1 END::DOUBLE AS season,
           greatest(1, floor(quantity * (coalesce(factor, 1) * season)))::BIGINT AS units
    FROM sales_history
    LEFT JOIN stores USING (store_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN demand_factors USING (city, category)
    WHERE sale_date IS NOT NULL AND quantity > 0
)
SELECT sale_month, city, category, sum(quantity)::BIGINT AS actual_units, sum(units)::BIGINT AS scenario_units,
       sum(units * coalesce(price, 0)) AS scenario_revenue, sum(units * coalesce(cost, 0)) AS scenario_cost
FROM restated
GROUP BY ALL
