SELECT row_number() OVER (ORDER BY abs(ratio - 2), product_id) AS position,
       product_id, excess_units, needed_units, ratio
FROM {product_imbalance}
WHERE needed_units > 0 AND excess_units >= 100 AND ratio BETWEEN 1 AND 3
QUALIFY position <= 5
