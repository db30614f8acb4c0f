-- Product groups ranked by quantity sold with their category totals.
WITH p AS (SELECT sale_product_id AS product_id, product_name,
         CASE WHEN product_category <> '' THEN product_category END AS category_name,
         CASE WHEN product_brand <> '' THEN product_brand END AS brand_name,
         product_price AS price, product_rating AS rating, product_reviews AS reviews,
         supplier_name, supplier_city
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data) r
  WHERE rn = 1),
f AS (SELECT r.sale_product_id AS product_id, r.sale_quantity, r.sale_total_price, p.product_name,
             p.category_name, p.rating, p.reviews
      FROM raw_data r LEFT JOIN p ON r.sale_product_id = p.product_id),
g AS (SELECT product_id, product_name, category_name, SUM(sale_quantity) AS total_quantity_sold,
             SUM(sale_total_price) AS rev, CAST(SUM(rating * 10) AS BIGINT) AS rs, COUNT(rating) AS rn,
             CAST(SUM(reviews) AS BIGINT) AS vs, COUNT(reviews) AS vn
      FROM f GROUP BY product_id, product_name, category_name),
c AS (SELECT category_name, CAST(SUM(sale_total_price) AS DOUBLE) AS category_revenue,
             SUM(sale_quantity) AS category_quantity, COUNT(DISTINCT product_id) AS products_count
      FROM f WHERE category_name IS NOT NULL GROUP BY category_name)
SELECT g.product_id, g.product_name, g.category_name, g.total_quantity_sold, CAST(g.rev AS DOUBLE) AS total_revenue,
       CASE WHEN rn > 0 THEN CAST((2 * rs * 10 + rn) // (2 * rn) AS DOUBLE) / 100 END AS avg_rating,
       CASE WHEN vn > 0 THEN CAST((2 * vs + vn) // (2 * vn) AS INTEGER) END AS avg_reviews,
       CAST(row_number() OVER (ORDER BY g.total_quantity_sold DESC NULLS LAST, g.product_id NULLS FIRST,
            g.product_name NULLS FIRST, g.category_name NULLS FIRST) AS INTEGER) AS rank_by_sales,
       c.category_revenue, c.category_quantity, c.products_count
FROM g LEFT JOIN c ON g.category_name = c.category_name
