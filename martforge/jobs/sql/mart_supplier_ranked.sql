-- Suppliers reached through products, ranked by revenue, with their country's revenue.
WITH p AS (SELECT sale_product_id AS product_id, product_name,
         CASE WHEN product_category <> '' THEN product_category END AS category_name,
         CASE WHEN product_brand <> '' THEN product_brand END AS brand_name,
         product_price AS price, product_rating AS rating, product_reviews AS reviews,
         supplier_name, supplier_city
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data) r
  WHERE rn = 1),
s AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_city NULLS FIRST) AS INTEGER) AS supplier_id,
         supplier_name, supplier_city, CASE WHEN supplier_country <> '' THEN supplier_country END AS country_name
  FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_city ORDER BY source_file, id) AS rn
        FROM raw_data) r WHERE rn = 1),
ps AS (SELECT p.product_id, p.price, s.supplier_id FROM p LEFT JOIN s
         ON p.supplier_name = s.supplier_name AND p.supplier_city IS NOT DISTINCT FROM s.supplier_city),
f AS (SELECT ps.supplier_id, s.supplier_name, s.supplier_city, s.country_name, ps.price, r.sale_quantity, r.sale_total_price
      FROM raw_data r LEFT JOIN ps ON r.sale_product_id = ps.product_id LEFT JOIN s ON ps.supplier_id = s.supplier_id),
g AS (SELECT supplier_id, supplier_name, supplier_city, country_name, SUM(sale_total_price) AS rev, COUNT(*) AS total_orders,
             SUM(price) AS ps_, COUNT(price) AS pn, SUM(sale_quantity) AS total_quantity
      FROM f GROUP BY supplier_id, supplier_name, supplier_city, country_name),
c AS (SELECT country_name, CAST(round(SUM(sale_total_price), 2) AS DOUBLE) AS country_revenue
      FROM f WHERE country_name IS NOT NULL GROUP BY country_name)
SELECT g.supplier_id, g.supplier_name, g.supplier_city, g.country_name, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       total_orders, CASE WHEN pn > 0 THEN CAST((2 * CAST(ps_ * 100 AS HUGEINT) + pn) // (2 * pn) AS DOUBLE) / 100 END AS avg_product_price, total_quantity,
       CAST(row_number() OVER (ORDER BY rev DESC NULLS LAST, g.supplier_id NULLS FIRST, g.supplier_name NULLS FIRST,
            g.supplier_city NULLS FIRST, g.country_name NULLS FIRST) AS INTEGER) AS rank_by_revenue,
       c.country_revenue
FROM g LEFT JOIN c ON g.country_name = c.country_name
