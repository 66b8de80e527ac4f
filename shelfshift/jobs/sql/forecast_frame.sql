WITH days AS (
    SELECT store_id, product_id, ds, false AS is_future, count(*) AS observations, sum(quantity)::BIGINT AS quantity
    FROM {series_observations} GROUP BY store_id, product_id, ds
    UNION ALL
    SELECT *, true, 0, NULL FROM {series_horizon}
), campaigns AS (
    SELECT store_id, product_id, ds, max(promotion) AS promotion, max(discount) AS discount
    FROM demand_regressors GROUP BY ALL
), calendar AS (
    SELECT ds, string_agg(DISTINCT holiday, ', ' ORDER BY holiday) AS holiday_names FROM holidays GROUP BY ds
)
SELECT days.*, coalesce(promotion, 0) AS promotion, coalesce(discount, 0) AS discount, holiday_names
FROM days LEFT JOIN campaigns USING (store_id, product_id, ds) LEFT JOIN calendar USING (ds)
