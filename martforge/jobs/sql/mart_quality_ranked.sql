-- Product quality per product with three rankings.
WITH p AS (SELECT sale_product_id AS product_id, product_name,
         CASE WHEN product_category <> '' THEN product_category END AS category_name,
         CASE WHEN product_brand <> '' THEN product_brand END AS brand_name,
         product_price AS price, product_rating AS rating, product_reviews AS reviews,
         supplier_name, supplier_city
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data) r
  WHERE rn = 1),
f AS (SELECT r.sale_product_id AS product_id, r.sale_quantity, r.sale_total_price, p.product_name,
             p.category_name, p.brand_name, p.rating, p.reviews
      FROM raw_data r LEFT JOIN p ON r.sale_product_id = p.product_id),
g AS (SELECT product_id, product_name, category_name, brand_name,
             CAST(SUM(rating * 10) AS BIGINT) AS rs, COUNT(rating) AS rn, MAX(rating) AS mx, MIN(rating) AS mn,
             SUM(reviews) AS total_reviews, SUM(sale_quantity) AS total_sales_volume, SUM(sale_total_price) AS rev
      FROM f GROUP BY product_id, product_name, category_name, brand_name),
h AS (SELECT *, CASE WHEN rn > 0 THEN CAST(rs AS DOUBLE) / rn END AS a FROM g)
SELECT product_id, product_name, category_name, brand_name,
       CASE WHEN rn > 0 THEN CAST((2 * rs * 10 + rn) // (2 * rn) AS DOUBLE) / 100 END AS avg_rating,
       CAST(mx AS DOUBLE) AS max_rating, CAST(mn AS DOUBLE) AS min_rating, total_reviews, total_sales_volume,
       CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       CAST(row_number() OVER (ORDER BY a DESC NULLS LAST, product_id NULLS FIRST, product_name NULLS FIRST,
            category_name NULLS FIRST, brand_name NULLS FIRST) AS INTEGER) AS rank_by_rating_desc,
       CAST(row_number() OVER (ORDER BY a ASC NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST,
            category_name NULLS FIRST, brand_name NULLS FIRST) AS INTEGER) AS rank_by_rating_asc,
       CAST(row_number() OVER (ORDER BY total_reviews DESC NULLS LAST, product_id NULLS FIRST, product_name NULLS FIRST,
            category_name NULLS FIRST, brand_name NULLS FIRST) AS INTEGER) AS rank_by_reviews
FROM h
