SELECT plan_id, store_id, name AS store_name, total_units,
       ['outflow', 'balanced', 'inflow'][sign(total_units_in - total_units_out) + 2] AS flow_class,
       IF(high = low, 1000, 300 + 2700 * (total_units - low) / (high - low)) AS overview_size,
       IF(high > 0, 500 + 2000 * total_units / high, NULL) AS intensity_size,
       IF(high > 0, 0.3 + 0.7 * total_units / high, NULL) AS intensity_shade,
       replace(replace(name, ' - ', chr(10)), ' ', chr(10)) AS label,
       regexp_replace(name, ' |$', chr(10)) AS two_line_label
FROM (
    SELECT *, nullif(store_name, '') AS name, min(total_units) OVER plan AS low, max(total_units) OVER plan AS high
    FROM {transfer_nodes}
    WINDOW plan AS (PARTITION BY plan_id)
)
