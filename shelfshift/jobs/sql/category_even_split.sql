WITH sizes AS (
    SELECT category, count(*) AS product_count, row_number() OVER (ORDER BY category) AS place,
           count(*) OVER () AS categories, (SELECT count(*) FROM products) AS whole
    FROM products WHERE category IS NOT NULL GROUP BY category
)
SELECT category, product_count, whole // categories + (place <= whole % categories)::BIGINT AS even_share
FROM sizes
