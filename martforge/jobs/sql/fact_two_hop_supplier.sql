-- Each sale's supplier reached through its product.
WITH p AS (SELECT sale_product_id AS product_id, supplier_name, supplier_city
           FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data) r
           WHERE rn = 1),
s AS (SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_city NULLS FIRST) AS INTEGER) AS supplier_id,
             supplier_name, supplier_city, CASE WHEN supplier_country <> '' THEN supplier_country END AS country_name
      FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_city ORDER BY source_file, id) AS rn FROM raw_data) r
      WHERE rn = 1),
ps AS (SELECT p.product_id, s.supplier_id FROM p LEFT JOIN s
         ON p.supplier_name = s.supplier_name AND p.supplier_city IS NOT DISTINCT FROM s.supplier_city),
t AS (SELECT f.id AS sale_id, f.sale_product_id AS product_id, ps.supplier_id, s.supplier_name, s.supplier_city,
             s.country_name, f.sale_total_price
      FROM raw_data f LEFT JOIN ps ON f.sale_product_id = ps.product_id LEFT JOIN s ON ps.supplier_id = s.supplier_id)
SELECT * FROM t
