-- Every fact row with its product's attributes.
WITH p AS (SELECT sale_product_id AS product_id, product_name,
                  CASE WHEN product_category <> '' THEN product_category END AS category_name,
                  CASE WHEN product_brand <> '' THEN product_brand END AS brand_name, product_price AS price
           FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data) r
           WHERE rn = 1)
SELECT f.id AS sale_id, f.sale_product_id AS product_id, f.sale_quantity, f.sale_total_price, p.product_name,
       p.category_name, p.brand_name, p.price
FROM raw_data f LEFT JOIN p ON f.sale_product_id = p.product_id
