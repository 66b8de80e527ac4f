SELECT plan_id, from_store_id, to_store_id, units_transferred,
       IF(high = low, 2, 0.5 + 4.5 * (units_transferred - low) / (high - low)) AS overview_width,
       IF(high > 0, 0.5 + 6 * units_transferred / high, NULL) AS intensity_width,
       IF(high > 0, 0.3 + 0.7 * units_transferred / high, NULL) AS intensity_shade
FROM (
    SELECT *, min(units_transferred) OVER plan AS low, max(units_transferred) OVER plan AS high
    FROM {network_export}
    WINDOW plan AS (PARTITION BY plan_id)
)
