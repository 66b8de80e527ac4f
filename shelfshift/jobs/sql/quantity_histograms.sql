WITH measured AS (
    SELECT 'quantity' AS measure, 30 AS bins, quantity AS value FROM sales_history
    UNION ALL SELECT 'current_stock', 30, current_stock FROM inventory
    UNION ALL SELECT 'excess_units', 20, excess_units FROM {inventory_analysis} WHERE inventory_status = 'Excess'
    UNION ALL SELECT 'needed_units', 20, needed_units FROM {inventory_analysis} WHERE inventory_status = 'Needed'
), spans AS (
    SELECT measure, bins, IF(min(value) = max(value), 0.5, 0)::DOUBLE AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM measured WHERE value IS NOT NULL GROUP BY measure, bins
), edges AS (
    SELECT measure, bin, low + bin * (high - low) / bins AS bin_start, low + (bin + 1) * (high - low) / bins AS bin_end
    FROM (SELECT *, unnest(range(bins)) AS bin FROM spans)
)
SELECT measure, bin, bin_start, bin_end,
       count(*) FILTER (value >= bin_start AND (value < bin_end OR bin = bins - 1)) AS value_count
FROM edges JOIN measured USING (measure)
GROUP BY ALL
