-- Pearson correlation of a product's rating and its units sold, over products with both.
WITH p AS (SELECT sale_product_id AS product_id, product_rating AS rating
           FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data) r
           WHERE rn = 1),
pts AS (SELECT CAST(p.rating AS DOUBLE) AS x, CAST(SUM(f.sale_quantity) AS DOUBLE) AS y
        FROM raw_data f JOIN p ON f.sale_product_id = p.product_id
        WHERE p.rating IS NOT NULL
        GROUP BY p.product_id, p.rating
        HAVING SUM(f.sale_quantity) IS NOT NULL)
SELECT COUNT(*) AS products,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM pts
