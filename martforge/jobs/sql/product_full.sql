-- Products (first raw row per id) with category and brand names.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data)
SELECT sale_product_id AS product_id, product_name,
       CASE WHEN product_category <> '' THEN product_category END AS category_name,
       CASE WHEN product_brand <> '' THEN product_brand END AS brand_name,
       product_price AS price, product_rating AS rating, product_reviews AS reviews, pet_category
FROM r WHERE rn = 1
