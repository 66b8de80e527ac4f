WITH observed AS (
    SELECT *, ds - DATE '1970-01-01' AS day, weekday(ds) AS weekday FROM {series_observations}
), trends AS (
    SELECT store_id, product_id, IF(min(day) = max(day), 0, regr_slope(quantity, day)) AS slope,
           avg(quantity) AS mean, avg(day) AS mid_day
    FROM observed GROUP BY ALL
), detrended AS (
    SELECT store_id, product_id, weekday, quantity - mean - slope * (day - mid_day) AS rest
    FROM observed JOIN trends USING (store_id, product_id)
), effects AS (
    SELECT store_id, product_id, weekday, avg(rest) AS effect FROM detrended GROUP BY ALL
), margins AS (
    SELECT store_id, product_id, 1.2815515655446004 * stddev_samp(rest - effect) AS margin
    FROM detrended JOIN effects USING (store_id, product_id, weekday) GROUP BY ALL
)
SELECT store_id, product_id, ds, mean + slope * (ds - DATE '1970-01-01' - mid_day) + coalesce(effect, 0) AS yhat,
       yhat - margin AS yhat_lower, yhat + margin AS yhat_upper
FROM (SELECT *, weekday(ds) AS weekday FROM {series_horizon})
JOIN trends USING (store_id, product_id)
JOIN margins USING (store_id, product_id)
LEFT JOIN effects USING (store_id, product_id, weekday)
