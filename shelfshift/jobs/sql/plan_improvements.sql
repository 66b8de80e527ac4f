WITH stages AS (
    FROM {plan_impact}
), gains AS (
    SELECT plan_id,
           (old.excess_items - new.excess_items)::DOUBLE AS "Reduction in Excess Items",
           (old.needed_items - new.needed_items)::DOUBLE AS "Reduction in Needed Items",
           old.excess_value - new.excess_value AS "Reduction in Excess Value",
           (new.balanced_items - old.balanced_items)::DOUBLE AS "Increase in Balanced Items",
           IF(old.turnover > 0, 100 * (new.turnover - old.turnover) / old.turnover, 0)
               AS "Product Turnover Improvement",
           IF(old.std_days > 0, 100 * (old.std_days - new.std_days) / old.std_days, 0)
               AS "Inventory Balance Improvement"
    FROM stages old JOIN stages new USING (plan_id)
    WHERE old.stage = 'before' AND new.stage = 'after'
)
FROM (UNPIVOT gains ON COLUMNS(* EXCLUDE plan_id) INTO NAME metric VALUE amount)
WHERE metric LIKE '%Improvement' OR round(amount, 2) != 0
