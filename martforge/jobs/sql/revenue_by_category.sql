-- Revenue, quantity, products and sales per product category of the star.
WITH p AS (SELECT sale_product_id AS product_id,
                  CASE WHEN product_category <> '' THEN product_category END AS category_name
           FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn
                 FROM raw_data) r WHERE rn = 1)
SELECT p.category_name, SUM(f.sale_total_price) AS revenue, SUM(f.sale_quantity) AS quantity,
       COUNT(DISTINCT f.sale_product_id) AS products, COUNT(*) AS sales
FROM raw_data f LEFT JOIN p ON f.sale_product_id = p.product_id
GROUP BY p.category_name
