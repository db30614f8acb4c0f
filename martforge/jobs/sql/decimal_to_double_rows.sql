-- Products null-filled for a sink without decimals: decimals become doubles.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data)
SELECT coalesce(sale_product_id, 0) AS product_id, coalesce(product_name, '') AS product_name,
       coalesce(CASE WHEN product_category <> '' THEN product_category END, '') AS category_name,
       coalesce(CASE WHEN product_brand <> '' THEN product_brand END, '') AS brand_name,
       CAST(coalesce(product_price, 0) AS DOUBLE) AS price, CAST(coalesce(product_rating, 0) AS DOUBLE) AS rating,
       CAST(coalesce(product_weight, 0) AS DOUBLE) AS weight
FROM r WHERE rn = 1
