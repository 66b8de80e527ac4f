SELECT *, round_even(greatest(forecast_units - current_stock, 0), 0)::BIGINT AS needed_units,
       round_even(greatest(current_stock - forecast_units, 0), 0)::BIGINT AS excess_units
FROM (
    SELECT store_id, product_id, round(sum(yhat), 6) AS forecast_units, coalesce(max(current_stock), 0) AS current_stock
    FROM {trend_weekday_forecast} LEFT JOIN inventory USING (store_id, product_id)
    GROUP BY ALL
)
